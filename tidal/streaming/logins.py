"""Login patterns that are reported while the stream runs."""

from __future__ import annotations

from bisect import insort

from tidal.streaming.timed import TimedProcess


class InTimeOrder(TimedProcess):
    """Takes a key's events by (time, arrival) instead of by arrival.

    Events wait until the watermark reaches them, when none before them can follow.  Rows are
    (time, order, ...).  Subclasses say what an event in its turn does.
    """

    def start(self) -> dict:
        return {"waiting": []}

    def add(self, state: dict, row: tuple) -> list[tuple]:
        insort(state["waiting"], list(row))
        return []

    def advance(self, state: dict, clock: int) -> list[tuple]:
        waiting, found, ready = state["waiting"], [], 0
        while ready < len(waiting) and waiting[ready][0] <= clock:
            found += self.take(state, *waiting[ready])
            ready += 1
        del waiting[:ready]
        return found

    def take(self, state: dict, time: int, order: int, *rest) -> list[tuple]:
        raise NotImplementedError

    def next_timer(self, state: dict) -> int | None:
        return state["waiting"][0][0] if state["waiting"] else None


class Lockouts(InTimeOrder):
    """Locks an account after ``fails`` failures in a row within ``within``, for ``lock`` milliseconds.

    Emits (order of the locking event, its time, unlock time, attempts blocked) when a lock ends.
    """

    def __init__(self, fails: int = 3, within: int = 60_000, lock: int = 900_000) -> None:
        self.fails, self.within, self.lock = fails, within, lock

    def start(self) -> dict:
        return {"waiting": [], "failed": [], "lock": None}

    def take(self, state: dict, time: int, order: int, event: str) -> list[tuple]:
        ended = self.unlock(state, time)
        if state["lock"]:
            state["lock"][3] += 1
        elif event != "fail":
            state["failed"] = []
        else:
            state["failed"] = [*state["failed"], time][-self.fails:]
            if len(state["failed"]) == self.fails and time - state["failed"][0] < self.within:
                state["lock"], state["failed"] = [order, time, time + self.lock, 0], []
        return ended

    def unlock(self, state: dict, time: int) -> list[tuple]:
        lock = state["lock"]
        if not lock or time < lock[2]:
            return []
        state["lock"] = None
        return [tuple(lock)]

    def advance(self, state: dict, clock: int) -> list[tuple]:
        found = super().advance(state, clock) + self.unlock(state, clock)
        if state["failed"] and clock >= state["failed"][-1] + self.within:
            state["failed"] = []
        return found

    def next_timer(self, state: dict) -> int | None:
        """Also the time from which earlier failures no longer count."""
        due = [super().next_timer(state), state["lock"] and state["lock"][2],
               state["failed"][-1] + self.within if state["failed"] else None]
        return min((time for time in due if time is not None), default=None)


class FailBursts(InTimeOrder):
    """Every run of two or more adjacent failures that spans less than ``span`` milliseconds.

    Emits (order of the first and last failure, how many, time of the first and last) when the
    last one's turn comes.  Only failures that a later one can still join are kept.
    """

    def __init__(self, span: int = 2_000) -> None:
        self.span = span

    def start(self) -> dict:
        return {"waiting": [], "open": []}

    def take(self, state: dict, time: int, order: int, event: str) -> list[tuple]:
        if event != "fail":
            state["open"] = []
            return []
        starts = [first for first in state["open"] if time - first[0] < self.span]
        state["open"] = [*starts, [time, order]]
        return [(first, order, len(starts) + 1 - i, began, time) for i, (began, first) in enumerate(starts)]

    def advance(self, state: dict, clock: int) -> list[tuple]:
        found = super().advance(state, clock)
        state["open"] = [first for first in state["open"] if clock - first[0] < self.span]
        return found

    def next_timer(self, state: dict) -> int | None:
        due = [super().next_timer(state), state["open"][-1][0] + self.span if state["open"] else None]
        return min((time for time in due if time is not None), default=None)
