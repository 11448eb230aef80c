"""Windows that stay open for corrections on a stream."""

from __future__ import annotations

from tidal.streaming.timed import TimedProcess


class Firings(TimedProcess):
    """Every result of a tumbling window count: the first one and each correction by a late row.

    A window of ``size`` milliseconds fires when the watermark reaches its end.  Rows that come
    up to ``lateness`` later each make it fire again, at once.  Then it is forgotten.  Rows are
    (time, order); results are (start, firing number, order of the correcting row, count).
    """

    def __init__(self, size: int, lateness: int) -> None:
        self.size, self.lateness = size, lateness

    def start(self) -> dict:
        # By start: rows counted, and firings so far.
        return {"clock": None, "open": {}}

    def add(self, state: dict, row: tuple) -> list[tuple]:
        time, order = row
        start = time - time % self.size
        window = state["open"].setdefault(str(start), [0, 0])
        window[0] += 1
        if state["clock"] is None or state["clock"] < start + self.size:
            return []
        window[1] += 1
        return [(start, window[1], order, window[0])]

    def advance(self, state: dict, clock: int) -> list[tuple]:
        state["clock"], found = clock, []
        for key, (count, firings) in list(state["open"].items()):
            end = int(key) + self.size
            if end <= clock and not firings:
                state["open"][key][1] = 1
                found.append((int(key), 1, None, count))
            if end + self.lateness <= clock:
                del state["open"][key]
        return found

    def next_timer(self, state: dict) -> int | None:
        return min((int(key) + self.size + (self.lateness if firings else 0)
                    for key, (_, firings) in state["open"].items()), default=None)
