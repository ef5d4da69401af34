"""Rolling measures over gap-free series, at a constant cost per row.

Spark recomputes a sliding window aggregate for every row, which is slow for frames that span a
year. This module computes running sums once per series, so the sum over any backward frame is
the difference of two running sums. Counts are integers, so those differences are exact.

All requested measures share one sort and two window operators. Each window partition is one
series, whose length depends on the date range rather than the size of the log::

    with_measures(series, ["agency_code"], "asof_date", {"weekly_mean": mean(trailing(7))})
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

WEEKLY = 7
POSITION = "_position"

# SQL templates for the terms that can be summed over a frame; {0} is the value column.
TERMS = {"value": "{0}", "active": "int({0} > 0)", "square": "double({0}) * {0}"}

# Multi-year sums of squares overflow a long and lose precision as a double, so each square is split
# into two parts that sum exactly: the nearest multiple of 2**32 and the remainder.
_COARSE_SQUARE = f"rint({TERMS['square']} / {2**32}D) * {2**32}D"
_PARTS = {
    "value": (TERMS["value"],),
    "active": (TERMS["active"],),
    "square": (_COARSE_SQUARE, f"{TERMS['square']} - {_COARSE_SQUARE}"),
}


class Frame(NamedTuple):
    """A window frame, as inclusive offsets from the current row in steps of ``stride`` rows.

    A strided frame looks backward over a daily series; ``WEEKLY`` selects the same weekday.
    """

    first: int
    last: int
    stride: int = 1

    @property
    def offsets(self) -> range:
        """The frame's row offsets relative to the current row."""
        return range(self.first * self.stride, self.last * self.stride + 1, self.stride)

    @property
    def size(self) -> str:
        """SQL for a backward frame's row count within the series; valid only if non-empty."""
        elapsed_periods = (
            POSITION if self.stride == 1 else f"ceil({POSITION} / {self.stride})"
        )
        return f"least({elapsed_periods} + {self.last}D, {len(self.offsets)}D)"


class FrameSum(NamedTuple):
    """The sum of one of ``TERMS`` over one frame; null where the frame is empty."""

    term: str
    frame: Frame

    @property
    def column(self) -> str:
        """The name of the column that ``with_frame_sums`` adds for this sum."""
        return "_".join(["", self.term, *map(str, self.frame)]).replace("-", "m")


class Measure(NamedTuple):
    """A SQL expression and the frame sums it depends on."""

    sql: str
    sums: tuple[FrameSum, ...]


def ahead(periods: int) -> Frame:
    """Return a frame of the next ``periods`` rows."""
    return Frame(1, periods)


def trailing(periods: int, stride: int = 1) -> Frame:
    """Return a frame of the last ``periods`` rows, including the current row."""
    return Frame(1 - periods, 0, stride)


def preceding(periods: int) -> Frame:
    """Return a frame of the ``periods`` rows before the trailing frame."""
    return Frame(1 - 2 * periods, -periods)


def preceding_inclusive(periods: int, stride: int = 1) -> Frame:
    """Return a frame from ``2 * periods`` to ``periods`` back, one row more than ``preceding``."""
    return Frame(-2 * periods, -periods, stride)


def total(frame: Frame, term: str = "value") -> Measure:
    """Return a measure for the sum over a frame."""
    frame_sum = FrameSum(term, frame)
    return Measure(frame_sum.column, (frame_sum,))


def active_periods(frame: Frame) -> Measure:
    """Return a measure counting the rows of a frame that have a positive value."""
    return total(frame, "active")


def periods_seen(frame: Frame) -> Measure:
    """Return a measure counting the rows of a backward frame that fall within the series."""
    return Measure(f"bigint(greatest({frame.size}, 0D))", ())


def mean(frame: Frame) -> Measure:
    """Return a measure for the mean over a backward frame."""
    sum_x = total(frame)
    return Measure(f"try_divide({sum_x.sql}, {frame.size})", sum_x.sums)


def stddev(frame: Frame) -> Measure:
    """Return a measure for the sample standard deviation over a backward frame.

    The result is null for a single row and 0 when all values are equal.
    """
    sum_x = total(frame)
    sum_sq = total(frame, "square")
    n = frame.size
    numerator = f"abs({n} * {sum_sq.sql} - {TERMS['square'].format(sum_x.sql)})"
    return Measure(
        f"sqrt(try_divide({numerator}, {n} * ({n} - 1)))", sum_x.sums + sum_sq.sums
    )


def build_measure_family(
    name_template: str,
    statistic: Callable[[Frame], Measure],
    frame: Callable[[int], Frame],
    spans: Iterable[int],
) -> dict[str, Measure]:
    """Build one measure per frame length, named by formatting ``name_template`` with the length."""
    return {name_template.format(span): statistic(frame(span)) for span in spans}


def ratio_formulas(
    name_template: str, numerator: str, denominator: str, spans: Iterable[int]
) -> dict[str, str]:
    """Build SQL for the ratio of two columns per span; null where the denominator is 0."""
    sql = f"try_divide({numerator}, {denominator})"
    return {name_template.format(span): sql.format(span, span) for span in spans}


def relative_change_formulas(
    name_template: str, current: str, previous: str, spans: Iterable[int]
) -> dict[str, str]:
    """Build SQL for the fractional change from ``previous`` to ``current`` per span."""
    return {
        name: f"{sql} - 1"
        for name, sql in ratio_formulas(name_template, current, previous, spans).items()
    }


def get_required_sums(measures: Mapping[str, Measure]) -> list[FrameSum]:
    """Return the distinct frame sums that ``measures`` depend on."""
    return sorted(
        {frame_sum for measure in measures.values() for frame_sum in measure.sums}
    )


def get_lookback_and_lookahead(measures: Mapping[str, Measure]) -> tuple[int, int]:
    """Return the maximum lookback and lookahead of ``measures``, in rows."""
    offsets = [
        0,
        *(
            offset
            for frame_sum in get_required_sums(measures)
            for offset in frame_sum.frame.offsets
        ),
    ]
    return -min(offsets), max(offsets)


def with_measures(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Measure],
    value_col: str = "requests",
) -> DataFrame:
    """Add named rolling measures of the integer column ``value_col`` to gap-free series."""
    sums_df = with_frame_sums(
        series, keys, time_col, get_required_sums(measures), value_col
    )
    return select_measures(sums_df, series.columns, measures)


def with_formulas(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add named SQL expressions, e.g. from ``ratio_formulas`` or ``relative_change_formulas``."""
    return df.selectExpr("*", *[f"{sql} AS {name}" for name, sql in formulas.items()])


def select_measures(
    sums_df: DataFrame, columns: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Select ``columns`` and the named measures from a DataFrame with precomputed frame sums."""
    measure_exprs = [f"{measure.sql} AS {name}" for name, measure in measures.items()]
    return sums_df.selectExpr(*columns, *measure_exprs)


def with_frame_sums(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    frame_sums: Sequence[FrameSum],
    value_col: str = "requests",
) -> DataFrame:
    """Add the 1-based row number within each series and the given frame sums."""
    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {time_col}"
        if keys
        else f"ORDER BY {time_col}"
    )
    running_exprs = {POSITION: f"row_number() OVER ({window})"}
    frame_exprs = []
    for frame_sum in frame_sums:
        term, frame = frame_sum
        if frame.last > 0:
            frame_clause = (
                f"ROWS BETWEEN {frame.first} FOLLOWING AND {frame.last} FOLLOWING"
            )
            sql = f"sum({TERMS[term].format(value_col)}) OVER ({window} {frame_clause})"
        else:
            parts = {
                f"_running_{term}_{index}_{frame.stride}": _running_sum(
                    part.format(value_col), frame.stride, time_col, window
                )
                for index, part in enumerate(_PARTS[term])
            }
            running_exprs |= parts
            sql = " + ".join(
                _frame_difference_sql(part, frame, window) for part in parts
            )
        frame_exprs.append(f"{sql} AS {frame_sum.column}")
    return with_formulas(series, running_exprs).selectExpr(
        *series.columns, POSITION, *frame_exprs
    )


def _running_sum(term: str, stride: int, time_col: str, window: str) -> str:
    """Build SQL summing ``term`` over the current row and every ``stride``-th row before it."""
    over_clause = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    if stride == 1:
        return f"sum({term}) {over_clause}"
    # Keep one running sum per weekday and select the one matching each row. Partitioning the
    # window by weekday would need two more sorts.
    phase = f"pmod(unix_date({time_col}), {stride})"
    cases = (
        f"WHEN {n} THEN sum(if({phase} = {n}, {term}, 0)) {over_clause}"
        for n in range(stride)
    )
    return f"CASE {phase} {' '.join(cases)} END"


def _frame_difference_sql(sum_col: str, frame: Frame, window: str) -> str:
    """Build SQL for a backward frame's sum as the difference of two running sum values."""
    end_sum = (
        f"lag({sum_col}, {-frame.offsets[-1]}) OVER ({window})"
        if frame.last
        else sum_col
    )
    prior_sum = f"lag({sum_col}, {frame.stride - frame.offsets[0]}, 0) OVER ({window})"
    return f"({end_sum} - {prior_sum})"
