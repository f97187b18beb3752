"""The ordered fold of page views over the event stream, as a processor of ``transformWithState``.

Rows of a page view arrive in any order. The processor keeps the rows it cannot fold yet in its
state and folds in event order the leading rows whose event time is below the watermark: a row that
arrives later and is not late has an event time at or above the watermark, so it cannot belong before
them. A timer folds what is left once the watermark has passed it.

For the same reason a copy of an event that is not late finds the first one still waiting, and is
dropped there.

Every call to the state store and every typed row in it costs far more than folding a row, so page
views are kept in groups and a group's state is read and written as one JSON text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ValueState

CLOSING_REASONS = ("pagehide", "beforeunload")
EVENT_COLUMNS = ["page_view_id", "event_id", "seq", "ts_us", "kind", "visibility", "flush_reason", "scroll_pct", "track",
                 "whatsapp", "instagram", "telegram"]
_ENGAGEMENT_COLUMNS = ["page_view_id", "load_seq", "load_us", "visibility", "last_seq", "last_us", "last_visibility", "visible_us", "max_scroll",
                       "click_counts", "whatsapp", "instagram", "telegram", "newest_us"]


def _read(state: ValueState, columns: list[str]) -> list[dict]:
    held = state.get()
    return [dict(zip(columns, row)) for row in json.loads(held[0])] if held else []


def _write(state: ValueState, columns: list[str], rows: list[dict]) -> None:
    if rows:
        state.update((json.dumps([[row[name] for name in columns] for row in rows], separators=(",", ":")),))
    else:
        state.clear()


class PageViewEngagement(StatefulProcessor):
    """Running engagement of a group of page views; one snapshot for each folded load or flush row.

    A page may be left open and flush again much later, so its summary stays until the watermark
    is ``retention_ms`` past the page view's newest row. Then all its state goes.
    """

    def __init__(self, retention_ms: int):
        self.retention_ms = retention_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", "rows STRING")
        self.engagement = handle.getValueState("engagement", "views STRING")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        yield from self._advance(rows, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._advance([], timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass

    def _advance(self, arrived: Iterable[Row], watermark_ms: int) -> Iterator[Row]:
        """Fold the rows that are complete and set a timer for the next change."""
        events = {row["event_id"]: row for row in _read(self.waiting, EVENT_COLUMNS)}
        held = len(events)
        for row in arrived:
            if row["event_id"] not in events:
                events[row["event_id"]] = {name: row[name] for name in EVENT_COLUMNS}
        views, waiting, folded = {}, [], 0
        for row in events.values():
            views.setdefault(row["page_view_id"], []).append(row)
        engagement = {s["page_view_id"]: s for s in _read(self.engagement, _ENGAGEMENT_COLUMNS)}
        due = []
        for view, rows in views.items():
            rows.sort(key=lambda row: (row["seq"], row["event_id"]))
            complete = next((at for at, row in enumerate(rows) if row["ts_us"] >= watermark_ms * 1000), len(rows))
            if complete:
                folded += complete
                yield from self._fold(engagement, view, rows[:complete])
            if complete < len(rows):
                waiting += rows[complete:]
                due.append(rows[complete]["ts_us"] // 1000 + 1)
        if len(events) > held or folded:
            _write(self.waiting, EVENT_COLUMNS, waiting)
        still_open = {row["page_view_id"] for row in waiting}
        ends = {view: s["newest_us"] // 1000 + self.retention_ms for view, s in engagement.items()}
        kept = [s for view, s in engagement.items() if view in still_open or ends[view] > watermark_ms]
        if folded or len(kept) < len(engagement):
            _write(self.engagement, _ENGAGEMENT_COLUMNS, kept)
        due += [end for end in ends.values() if end > watermark_ms]
        if due:
            self.handle.registerTimer(min(due))

    def _fold(self, engagement: dict[str, dict], view: str, rows: list[dict]) -> Iterator[Row]:
        s = engagement.get(view)
        if s is None:
            s = engagement[view] = dict.fromkeys(_ENGAGEMENT_COLUMNS) | dict.fromkeys(("visible_us", "whatsapp", "instagram", "telegram", "newest_us"), 0)
            s["page_view_id"] = view
        counts = json.loads(s["click_counts"] or "{}")
        for row in rows:
            snapshot = self._add(s, counts, row)
            if snapshot:
                yield Row(event_id=row["event_id"], page_view_id=view, seq=row["seq"], ts_us=row["ts_us"], **snapshot)
        s["newest_us"] = max(s["newest_us"], *(row["ts_us"] for row in rows))
        s["click_counts"] = json.dumps(counts)

    @staticmethod
    def _add(s: dict, counts: dict[str, int], row: dict) -> dict | None:
        """Add a row to the running values; returns the snapshot that a load or flush row gives."""
        kind = row["kind"]
        if kind == "load" and s["load_seq"] is None:
            s["load_seq"], s["load_us"], s["visibility"] = row["seq"], row["ts_us"], row["visibility"] or "visible"
        if kind == "visibility" and s["load_seq"] is not None and row["visibility"] is not None:
            s["visibility"] = row["visibility"]
        if s["last_seq"] is not None and s["load_seq"] is not None and s["last_seq"] >= s["load_seq"]:
            if s["last_visibility"] != "hidden":
                s["visible_us"] += max(0, row["ts_us"] - s["last_us"])
        s["last_seq"], s["last_us"], s["last_visibility"] = row["seq"], row["ts_us"], s["visibility"] or "visible"
        if row["scroll_pct"] is not None:
            s["max_scroll"] = max(s["max_scroll"] or 0, row["scroll_pct"])
        if row["track"]:
            counts[row["track"]] = counts.get(row["track"], 0) + 1
            for name in ("whatsapp", "instagram", "telegram"):
                s[name] += row[name]
        if kind not in ("load", "flush") or s["load_seq"] is None:
            return None
        return {
            "flush_reason": "page_view" if kind == "load" else (row["flush_reason"] or "scheduled"),
            "duration_ms": (row["ts_us"] - s["load_us"]) // 1000, "visible_ms": s["visible_us"] // 1000,
            "max_scroll_pct": s["max_scroll"] or 0, "click_any": bool(counts), "click_counts": json.dumps(counts),
            "whatsapp_clicks": s["whatsapp"], "instagram_clicks": s["instagram"],
            "external_redirects": s["whatsapp"] + s["instagram"] + s["telegram"],
            "redirected_to_whatsapp": s["whatsapp"] > 0, "redirected_to_instagram": s["instagram"] > 0,
            "closed": kind == "flush" and row["flush_reason"] in CLOSING_REASONS}
