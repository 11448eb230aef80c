"""Sink writers with made-up clients that record what they receive in files."""

from __future__ import annotations

import glob
import json
import os
import tempfile
import uuid

from tidal.sinks import text, topic


class FileHashClient:
    """Made up for the test: a hash store that appends each pipelined HSET to a file."""

    def __init__(self, folder):
        self.folder = folder

    def pipeline(self):
        return _FilePipeline(self.folder)


class _FilePipeline:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.pending = []

    def hset(self, name, key, value):
        self.pending.append({"hash": name, "field": key, "value": value})

    def execute(self):
        with open(self.path, "a", encoding="utf-8") as f:
            for p in self.pending:
                f.write(json.dumps(p) + "\n")
        self.pending = []


class FileBulkClient:
    """Made up for the test: a search index that appends each bulk request to a file."""

    def __init__(self, folder):
        self.folder = folder

    def bulk(self, actions):
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.jsonl"), "w", encoding="utf-8") as f:
            for a in actions:
                f.write(json.dumps(a) + "\n")


def _read(folder):
    rows = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as f:
            rows.extend(json.loads(line) for line in f)
    return rows


def test_messages_and_text_lines(spark):
    df = spark.createDataFrame([("sensor_9", 1772409600123, 41), ("sensor_1", 5, None)],
                               "id string, ts long, vc int")
    values = [json.loads(r.value) for r in topic.json_messages(df).collect()]
    assert values == [{"id": "sensor_9", "ts": 1772409600123, "vc": 41},
                      {"id": "sensor_1", "ts": 5, "vc": None}]
    lines = sorted(r.line for r in text.delimited_lines(df, ["id", "ts", "vc"]).collect())
    assert lines == ["sensor_1_5_", "sensor_9_1772409600123_41"]
