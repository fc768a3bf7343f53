"""Keyed state for the stream forms of the "so far" jobs.

Each processor runs under ``transformWithStateInPandas``: rows are grouped by
key, a key's rows of one micro-batch arrive together, and its state lives in
the state store of the query checkpoint, so it survives restarts. Within a
batch a key's rows are sorted by the order column before they are folded;
across batches the order is the feed's batch order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)


def _rows(batches: Iterator[pd.DataFrame], order: str | None) -> pd.DataFrame:
    pdf = pd.concat(list(batches), ignore_index=True)
    if order is not None:
        pdf = pdf.sort_values(order, kind="stable", ignore_index=True)
    return pdf


class RunningFold(StatefulProcessor):
    """Emit, for every input row, the key's running sum (or count) so far.

    ``value`` None counts rows; otherwise nulls add nothing and the running
    value stays null until a key has seen a non-null value. State is kept
    forever.
    """

    def __init__(self, *, order: str, value: str | None, out: str, keep: Sequence[str],
                 state_type: str = "bigint"):
        self.order, self.value, self.out, self.keep = order, value, out, list(keep)
        self.state_type = state_type

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", f"acc {self.state_type}")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.order)
        prev = self.acc.get()[0] if self.acc.exists() else None
        if self.value is None:
            running = pd.Series(range(1, len(pdf) + 1), dtype="int64") + (prev or 0)
        else:
            vals = pdf[self.value]
            seen = vals.notna().cumsum() > 0
            running = vals.fillna(0).cumsum() + (prev or 0)
            if prev is None:
                running = running.where(seen, None)
        last = running.iloc[-1]
        if last is not None and not pd.isna(last):
            # a null anywhere in an Arrow batch makes the pandas column float
            self.acc.update((self._cast(last),))
        out = pdf[self.keep].copy()
        out[self.out] = running.values
        yield out

    def _cast(self, v):
        return float(v) if self.state_type in ("double", "float") else int(v)

    def close(self) -> None:
        pass


class RunningHistory(StatefulProcessor):
    """Emit, for every input row, the key's list of values so far (nulls kept).

    Histories are never cut.
    """

    def __init__(self, *, order: str, value: str, out: str, keep: Sequence[str]):
        self.order, self.value, self.out, self.keep = order, value, out, list(keep)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.history = handle.getListState("history", "v string")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.order)
        seen = [r[0] for r in self.history.get()] if self.history.exists() else []
        lists = []
        for v in pdf[self.value]:
            seen.append(None if pd.isna(v) else v)
            lists.append(list(seen))
        self.history.appendList([(None if pd.isna(v) else v,) for v in pdf[self.value]])
        out = pdf[self.keep].copy()
        out[self.out] = lists
        yield out

    def close(self) -> None:
        pass


class KeyedCountWindows(StatefulProcessor):
    """Sum every ``size`` consecutive rows of a key; partial windows wait in state."""

    def __init__(self, *, size: int, order: str, value: str, key_col: str):
        self.size, self.order, self.value, self.key_col = size, order, value, key_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getValueState(
            "open", "window_no bigint, rows bigint, first_seq bigint, total bigint")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.order)
        window_no, count, first, total = self.open.get() if self.open.exists() else (0, 0, None, 0)
        done = []
        for seq, v in zip(pdf[self.order], pdf[self.value]):
            if count == 0:
                first = int(seq)
            count += 1
            total += 0 if pd.isna(v) else int(v)
            if count == self.size:
                done.append((key[0], window_no, first, int(seq), total))
                window_no, count, first, total = window_no + 1, 0, None, 0
        self.open.update((window_no, count, first, total))
        yield pd.DataFrame(done, columns=[self.key_col, "window_no", "first_seq", "last_seq", "total"])

    def close(self) -> None:
        pass


class MinuteTotals(StatefulProcessor):
    """At each minute end, emit the key's all-time total if it had rows that minute.

    The total is never reset. Sums wait per minute in map state until their
    minute's timer fires, so a batch spanning several minutes is split right.
    Timers fire on processing time for live feeds or, for replays of recorded
    arrival times, on event time.
    """

    MINUTE_MS = 60_000

    def __init__(self, *, time_ms: str, value: str, key_col: str):
        self.time_ms, self.value, self.key_col = time_ms, value, key_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.total = handle.getValueState("total", "total bigint")
        self.pending = handle.getMapState("pending", "minute_end bigint", "amount bigint")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, None)
        ends = (pdf[self.time_ms].astype("int64") // self.MINUTE_MS + 1) * self.MINUTE_MS
        sums = pdf[self.value].fillna(0).astype("int64").groupby(ends).sum()
        for end, amount in sums.items():
            end = int(end)
            before = self.pending.getValue((end,))[0] if self.pending.containsKey((end,)) else 0
            self.pending.updateValue((end,), (before + int(amount),))
            self.handle.registerTimer(end)
        yield pd.DataFrame({self.key_col: pd.Series([], dtype="object"),
                            "fire_ms": pd.Series([], dtype="int64"),
                            "total": pd.Series([], dtype="int64")})

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        fire = expiredTimerInfo.getExpiryTimeInMs()
        total = self.total.get()[0] if self.total.exists() else 0
        for (end,) in list(self.pending.keys()):
            if end <= fire:
                total += self.pending.getValue((end,))[0]
                self.pending.removeKey((end,))
        self.total.update((total,))
        yield pd.DataFrame({self.key_col: [key[0]], "fire_ms": [fire], "total": [total]})

    def close(self) -> None:
        pass


class GapSessions(StatefulProcessor):
    """Per key, a session closes once ``gap`` ms pass without a new row.

    The open session (start, last, total, rows) lives in value state with one
    timer at ``last + gap``; a later row more than ``gap`` after ``last`` closes
    it at once, otherwise the timer emits it without waiting for new input.
    Rows exactly ``gap`` apart share a session.
    """

    def __init__(self, *, time_ms: str, value: str, key_col: str, gap_ms: int):
        self.time_ms, self.value, self.key_col, self.gap = time_ms, value, key_col, gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "start bigint, last bigint, total bigint, rows bigint")

    def _emit(self, key, start, last, total, rows) -> dict:
        return {self.key_col: key[0], "start_ms": start, "end_ms": last + self.gap,
                "total": total, "rows": rows}

    def _empty(self) -> pd.DataFrame:
        return pd.DataFrame({self.key_col: pd.Series([], dtype="object"),
                             "start_ms": pd.Series([], dtype="int64"),
                             "end_ms": pd.Series([], dtype="int64"),
                             "total": pd.Series([], dtype="int64"),
                             "rows": pd.Series([], dtype="int64")})

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.time_ms)
        state = self.open.get() if self.open.exists() else None
        if state is not None:
            self.handle.deleteTimer(int(state[1]) + self.gap + 1)
        closed = []
        for t, v in zip(pdf[self.time_ms], pdf[self.value]):
            t, v = int(t), (0 if pd.isna(v) else int(v))
            if state is not None and t - state[1] > self.gap:
                closed.append(self._emit(key, *state))
                state = None
            state = (t, t, v, 1) if state is None else (state[0], max(state[1], t), state[2] + v, state[3] + 1)
        self.open.update(tuple(int(x) for x in state))
        # strictly after last + gap, so a row exactly one gap later still joins
        self.handle.registerTimer(int(state[1]) + self.gap + 1)
        yield pd.DataFrame(closed) if closed else self._empty()

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.open.exists():
            state = self.open.get()
            self.open.clear()
            yield pd.DataFrame([self._emit(key, *[int(x) for x in state])])
        else:
            yield self._empty()

    def close(self) -> None:
        pass
