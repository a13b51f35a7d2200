"""Render Markdown and JSON reports from summary tables with one row per model, segment or feature."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_for_report(value: Column | str) -> Column:
    """Round half up to four decimal places, the precision reports use for display and comparison."""
    return F.round(value, 4)


def markdown_header(columns: Sequence[str]) -> list[str]:
    """Return the header and separator lines of a Markdown table."""
    return [f"| {' | '.join(columns)} |", "|---" * len(columns) + "|"]


def markdown_row(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an expression that formats a row of ``df`` as a Markdown table row, showing nulls as n/a."""
    dtypes = dict(df.dtypes)
    values = (
        (
            round_for_report(name).cast("decimal(38,4)")
            if dtypes[name] == "double"
            else F.col(name)
        )
        for name in columns
    )
    cells = (F.coalesce(value.cast("string"), F.lit("n/a")) for value in values)
    return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))


def _ordered_lines(
    df: DataFrame, line_expr: Column, order_by: Sequence[Column | str]
) -> Iterator[str]:
    return (row[0] for row in df.orderBy(*order_by).select(line_expr).toLocalIterator())


def markdown_table(df: DataFrame, *order_by: Column | str) -> Iterator[str]:
    """Yield the lines of a Markdown table, with rows sorted by ``order_by``."""
    yield from markdown_header(df.columns)
    yield from _ordered_lines(df, markdown_row(df, df.columns), order_by)


def markdown_report(title: str, sections: Mapping[str, Iterable[str]]) -> Iterator[str]:
    """Yield the lines of a Markdown document with a heading and body for each entry in ``sections``."""
    yield f"# {title}"
    for heading, lines in sections.items():
        yield from ("", f"## {heading}", "")
        yield from lines


def json_object(df: DataFrame, key: str, value: Column) -> Iterator[str]:
    """Yield the lines of a JSON object that maps each row's ``key`` to its ``value``."""
    separator = " "
    yield "{"
    for entry_json in _ordered_lines(
        df, F.to_json(F.create_map(F.col(key), value)), [key]
    ):
        yield f"{separator} {entry_json[1:-1]}"
        separator = ","
    yield "}"
