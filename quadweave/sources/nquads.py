"""Parsing and serialization of N-Quads-star text, with one statement per line."""

from pyspark.sql import DataFrame

from quadweave.functions import syntax


def parse_statements(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each valid statement in `line` into a (g, s, p, o) row, keeping `passthrough_cols`."""
    return (
        lines.where(syntax.is_statement("line"))
        .select(syntax.statement_parts("line").alias("parts"), *passthrough_cols)
        .select(syntax.statement_quad("parts").alias("quad"), *passthrough_cols)
        .select("quad.*", *passthrough_cols)
    )


def broken_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine: invalid statements, ignoring nulls, blanks and comments."""
    return lines.where(syntax.is_broken("line")).select("line_id", "file_name", "line")


def format_statements(quads: DataFrame) -> DataFrame:
    """Serialize each row of `quads` as a statement in a `line` column."""
    return quads.select(syntax.format_statement().alias("line"))
