"""Data-quality rules and the all-or-nothing gate.

A rule names one column and says which of its values are unexpected. All
rules of a suite are evaluated together in one aggregate over the data (one
scan, partial aggregation before any shuffle), optionally per group such as
the export file. A rule succeeds only when no value is unexpected; nulls are
counted as missing and pass every rule except the not-null rule.

The checked columns can be read the way a pandas-based CSV reader reads them,
turning null-like tokens into nulls (see ``NULL_TOKENS``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions.numbers import parse_amount
from orderlake.functions.text import null_tokens_to_null
from orderlake.functions.times import is_iso_8601

# Accepted city spellings of the batch suite, case and spaces significant.
ACCEPTED_CITIES = (
    "New York", "new york", "NY", "Chicago", "chicago", "San Francisco", "Austin", "Seattle", "Miami",
)

# Expectation names, as the quality reports spell them.
NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
POSITIVE = "expect_column_values_to_be_positive"
ISO_8601 = "expect_column_values_to_match_iso8601"
EXISTS = "expect_column_to_exist"

REPORT_COLUMNS = ("rule", "column_name", "element_count", "missing_count", "unexpected_count", "success")


class QualityGateError(RuntimeError):
    """Raised when a load fails its quality gate; carries the rule report rows, the most frequent offending values, and
    the path of a table with all of them."""

    def __init__(self, report: list[dict], values: list[dict] | None = None, detail_path: str | None = None):
        self.report, self.values, self.detail_path = report, values or [], detail_path
        failed = sorted({r["rule"] + " on " + r["column_name"] for r in report if not r["success"]})
        shown = "".join(f"; {v['column_name']} {v['value']!r} in {v['unexpected_rows']} rows" for v in self.values)
        where = f"; all offending values are in {detail_path}" if detail_path else ""
        super().__init__("quality gate failed: " + "; ".join(failed) + shown + where)


@dataclass(frozen=True)
class Rule:
    """One expectation on one column.

    unexpected: given the checked value (never null when called), a boolean
    column that is true when the value breaks the rule. None means only nulls
    are unexpected (the not-null rule).
    valid_values: a one-column DataFrame of allowed values, for membership in
    a reference table; it is joined in, so its size does not matter.
    """

    expectation: str
    column: str
    unexpected: Callable[[Column], Column] | None = None
    tokens_as_null: bool = True
    valid_values: DataFrame | None = field(default=None, compare=False)

    def checked(self) -> Column:
        c = F.col(self.column).cast("string")
        return null_tokens_to_null(c) if self.tokens_as_null else c


def expect_not_null(column: str = "order_id", tokens_as_null: bool = True) -> Rule:
    """Completeness: a null (or null token) is unexpected."""
    return Rule(NOT_NULL, column, None, tokens_as_null)


def expect_between(column: str = "amount", lo: float = 0.01, hi: float = 1000.0,
                   tokens_as_null: bool = True) -> Rule:
    """Range, both ends inclusive; text that is not a number is unexpected."""
    def bad(v: Column) -> Column:
        return ~F.coalesce(parse_amount(v).between(lo, hi), F.lit(False))
    return Rule(BETWEEN, column, bad, tokens_as_null)


def expect_positive(column: str = "amount", tokens_as_null: bool = True) -> Rule:
    """Strictly above zero with no ceiling; non-numbers are unexpected."""
    def bad(v: Column) -> Column:
        return ~F.coalesce(parse_amount(v) > 0, F.lit(False))
    return Rule(POSITIVE, column, bad, tokens_as_null)


def expect_in_set(column: str = "city", values: Sequence[str] = ACCEPTED_CITIES,
                  tokens_as_null: bool = True) -> Rule:
    """Exact, case-sensitive membership in a fixed list."""
    values = list(values)
    return Rule(IN_SET, column, lambda v: ~v.isin(*values), tokens_as_null)


def expect_in_column(column: str, valid_values: DataFrame, tokens_as_null: bool = False) -> Rule:
    """Exact membership in the values of a reference table's column."""
    return Rule(IN_SET, column, None, tokens_as_null, valid_values.select(valid_values.columns[0]))


def expect_known_restaurant(column: str = "restaurant", names: DataFrame | Sequence[str] = ()) -> Rule:
    """A restaurant name is one of the valid ones: a column of a reference table
    (such as the store list) or a fixed list."""
    if isinstance(names, DataFrame):
        return expect_in_column(column, names)
    return expect_in_set(column, names, tokens_as_null=False)


def expect_iso8601(column: str = "timestamp") -> Rule:
    """Whole text is an ISO 8601 date-time with 'T' naming a real date."""
    return Rule(ISO_8601, column, lambda v: ~is_iso_8601(v), tokens_as_null=False)


def expect_no_lacking(column: str) -> Rule:
    """The column names what a file's header lacks; any name is unexpected."""
    return Rule(EXISTS, column, lambda v: F.lit(True), tokens_as_null=False)


def default_suite() -> list[Rule]:
    """The batch gate's three rules: order id present, amount in range, city accepted."""
    return [expect_not_null("order_id"), expect_between("amount"), expect_in_set("city")]


def documented_suite(valid_restaurants: DataFrame) -> list[Rule]:
    """The documented four rules: order id present, amount positive, restaurant
    valid, ISO 8601 timestamp."""
    return [
        expect_not_null("order_id"),
        expect_positive("amount"),
        expect_in_column("restaurant", valid_restaurants),
        expect_iso8601("timestamp"),
    ]


def _flag(i: int) -> str:
    return f"_valid_{i}"


def _attach_memberships(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Left-joins each lookup list as a flag column. The list side is
    deduplicated first, so each data row matches at most once; adaptive
    execution broadcasts it when it is small."""
    for i, r in enumerate(rules):
        if r.valid_values is None:
            continue
        name = r.valid_values.columns[0]
        ref = (r.valid_values.select(F.col(name).cast("string").alias(f"_key_{i}"))
               .where(F.col(f"_key_{i}").isNotNull()).distinct()
               .withColumn(_flag(i), F.lit(True)))
        df = df.join(ref, r.checked() == F.col(f"_key_{i}"), "left").drop(f"_key_{i}")
    return df


def _is_unexpected(i: int, r: Rule) -> Column:
    v = r.checked()
    if r.valid_values is not None:
        return v.isNotNull() & F.col(_flag(i)).isNull()
    if r.unexpected is None:
        return v.isNull()
    return v.isNotNull() & r.unexpected(v)


def _check_columns(df: DataFrame, rules: Sequence[Rule]) -> None:
    missing = sorted({r.column for r in rules if r.column not in df.columns})
    if missing:
        raise ValueError("checked column(s) not in the data: " + ", ".join(missing))


def validate(df: DataFrame, rules: Sequence[Rule] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Quality report: one row per rule (per group of `by`) with element,
    missing and unexpected counts and success. All rules are computed in a
    single aggregate."""
    rules = list(rules or default_suite())
    _check_columns(df, rules)
    data = _attach_memberships(df, rules)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.checked().isNull()).alias(f"_m{i}"))
        aggs.append(F.count_if(_is_unexpected(i, r)).alias(f"_u{i}"))
    grouped = data.groupBy(*by).agg(*aggs) if by else data.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(r.expectation).alias("rule"),
            F.lit(r.column).alias("column_name"),
            F.col("_n").alias("element_count"),
            F.col(f"_m{i}").alias("missing_count"),
            F.col(f"_u{i}").alias("unexpected_count"),
            (F.col(f"_u{i}") == 0).alias("success"),
        )
        for i, r in enumerate(rules)
    ])
    return grouped.select(*by, F.inline(rows))


def unexpected_counts(df: DataFrame, rules: Sequence[Rule] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Every unexpected value as written, per rule (and group of `by`), with the
    number of rows that hold it. Rules without unexpected values give no rows.

    Each data row contributes one (rule, value) pair per rule it breaks; the pairs
    are counted with partial aggregation."""
    rules = list(rules or default_suite())
    _check_columns(df, rules)
    data = _attach_memberships(df, rules)
    hits = F.array(*[
        F.when(_is_unexpected(i, r), F.struct(
            F.lit(r.expectation).alias("rule"),
            F.lit(r.column).alias("column_name"),
            F.col(r.column).cast("string").alias("value"),
        ))
        for i, r in enumerate(rules)
    ])
    pairs = data.select(*by, F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h")).select(*by, "h.*")
    return pairs.groupBy(*by, "rule", "column_name", "value").agg(F.count(F.lit(1)).alias("unexpected_rows"))


def unexpected_values(df: DataFrame, rules: Sequence[Rule] | None = None, n: int = 20) -> DataFrame:
    """Failure detail in short: the most frequent unexpected values of each rule."""
    return most_frequent(unexpected_counts(df, rules), n)


def most_frequent(counted: DataFrame, n: int = 20) -> DataFrame:
    """Of counted unexpected values, the n most frequent per rule (ties by value,
    null first), with their rank from 1. The top n is cut with a row_number filter
    that Spark applies per partition before the final sort."""
    order = Window.partitionBy("rule", "column_name").orderBy(
        F.desc("unexpected_rows"), F.asc_nulls_first("value"))
    return (counted.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("rule", "column_name", "value", "unexpected_rows", "rank"))


def gate_decisions(df: DataFrame, rules: Sequence[Rule] | None = None, by: Sequence[str] = ("file_name",)) -> DataFrame:
    """Per group (an export): passed when every rule succeeds, and the sorted
    names of the failing rules."""
    return decisions_from_report(validate(df, rules, by), by)


def decisions_from_report(report: DataFrame, by: Sequence[str] = ("file_name",)) -> DataFrame:
    """Gate decisions per group from a validate() report grouped by `by`."""
    return report.groupBy(*by).agg(
        F.bool_and("success").alias("passed"),
        F.sort_array(F.collect_set(F.when(~F.col("success"), F.col("rule")))).alias("failed_rules"),
    )


def quality_gate(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """All or nothing for one load: returns df when every rule succeeds, else
    raises QualityGateError carrying the report. Only the few report rows reach
    the driver."""
    report = [r.asDict() for r in validate(df, rules).collect()]
    if not all(r["success"] for r in report):
        raise QualityGateError(report)
    return df
