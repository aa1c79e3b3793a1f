"""As-of join: look up the row in effect for a key at a given timestamp.

Joining on the key alone and filtering on time would compare every frame of a high-volume bed with
every change in that bed's history. Instead, each key's changes are split into pages with a fixed
row count. A probe row first finds its page by joining the much smaller table of page bounds, and
then joins on key and page. Each probe row is therefore compared with at most one page of rows per
join, regardless of the length of the history.

Each lookup table is broadcast only if its measured size is within the threshold, which avoids
shuffling the probe side. Otherwise a shuffle join is used, and skewed pages are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import with_salt
from pulseloom.operators.ordered import OrderedGroups, lead_value, row_index
from pulseloom.operators.sizes import GroupSizes
from pulseloom.storage import materialize
from pulseloom.tuning import BROADCAST_BYTES, PAGE_ROWS


class Timeline:
    """A per-key change history in which each row is valid from its timestamp until the next row's.

    ``changes`` must be unique by key and timestamp. A null timestamp means an unbounded start.
    Adds ``until``, the next row's timestamp, and ``position``, the 0-based index within the key.

    ``demand`` gives the key distribution of the probe side. If it is omitted, a shuffle join needs
    an extra scan of the probe side to detect skew.
    """

    def __init__(
        self, changes: OrderedGroups, demand: GroupSizes | None = None
    ) -> None:
        (self._since,) = changes.order
        self._changes = changes
        self._demand = demand
        periods_df = changes.scan(
            position=row_index(), until=lead_value(self._since)
        ).rows
        self._page_rows = max(2, PAGE_ROWS.of(periods_df.sparkSession))
        # Every page level is derived from the periods, so materialize them to avoid repeated sorts.
        self._periods = materialize(periods_df) if self._page_lengths() else periods_df

    def lookup(self, probe_df: DataFrame, time_expr: str, *columns: str) -> DataFrame:
        """Add ``columns`` from the period valid at ``time_expr`` to each row, or nulls if none is.

        ``probe_df`` may be streaming and must have the timeline's key columns. ``time_expr`` is a
        SQL expression over ``probe_df``, and each of ``columns`` is a SQL expression over the
        periods. Null keys and null timestamps never match.
        """
        probe_df = probe_df.selectExpr("*", f"{time_expr} AS _at", "0L AS _page")
        for page_size in self._page_lengths():
            probe_df = self._join(
                probe_df, self._page_bounds(page_size), page_size, "page"
            )
            probe_df = probe_df.withColumn("_page", expr("coalesce(page, 0)")).drop(
                "page"
            )
        periods_df = self._periods.selectExpr("*", "position AS page")
        return self._join(probe_df, periods_df, 1, *columns).drop("_at", "_page")

    def _page_lengths(self) -> list[int]:
        """Return the number of periods per page at each required index level, largest first."""
        page_sizes, page_size = [], self._page_rows
        while page_size < self._changes.sizes.largest:
            page_sizes.insert(0, page_size)
            page_size *= self._page_rows
        return page_sizes

    def _page_bounds(self, page_size: int) -> DataFrame:
        # Omit each key's first page, since unmatched probe rows default to it. This keeps the many
        # keys with short histories out of the bounds table.
        later_pages_df = self._periods.where(f"position >= {page_size}")
        return summarize(
            later_pages_df.selectExpr("*", f"position DIV {page_size} AS page"),
            [*self._changes.keys, "page"],
            **{self._since: f"min({self._since})", "until": "max_by(until, position)"},
        )

    def _join(
        self, probe_df: DataFrame, pages_df: DataFrame, page_size: int, *columns: str
    ) -> DataFrame:
        """Left join each probe row to the ``pages_df`` row in its current page covering ``_at``."""
        join_keys = [*self._changes.keys, "_page"]
        sizes = self._changes.sizes
        pages_df = pages_df.selectExpr("*", f"page DIV {self._page_rows} AS _page")
        if sizes.size_bytes / page_size <= BROADCAST_BYTES.of(pages_df.sparkSession):
            pages_df = broadcast(pages_df)
        elif not probe_df.isStreaming:
            probe_sizes = self._demand or GroupSizes.of(
                probe_df.select(*join_keys), join_keys
            )
            rows_per_key = (
                sizes.largest // page_size if self._demand else self._page_rows
            )
            probe_df, pages_df = with_salt(
                probe_df, pages_df, probe_sizes, rows_per_key
            )
            join_keys.append("_salt")

        temp_cols = {
            **{f"_key_{key}": key for key in join_keys},
            "_since": self._since,
            "_until": "until",
        }
        right_df = pages_df.selectExpr(
            *(f"{sql} AS {name}" for name, sql in temp_cols.items()), *columns
        )
        conditions = [
            *(f"{key} = _key_{key}" for key in join_keys),
            "coalesce(_since, _at) <= _at",
            "(_until IS NULL OR _at < _until)",
        ]
        return probe_df.join(right_df, expr(" AND ".join(conditions)), "left").drop(
            *temp_cols, "_salt"
        )
