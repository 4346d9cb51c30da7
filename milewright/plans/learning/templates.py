"""Mine line templates from the text logs and propose rules for those the grammar does not match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    lit,
    lower,
    map_from_entries,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from milewright.functions.grammar import (
    LINE_LABEL,
    PHRASE,
    STANDARD_GRAMMAR,
    LogGrammar,
)
from milewright.functions.text import strip
from milewright.functions.values import any_of, null_if_empty, total
from milewright.operators.aggregates import get_last_row_per_key
from milewright.operators.joins import lookup_join
from milewright.sources.scratch import materialize
from milewright.sources.tables import read_table

WILDCARD = "<*>"

_TOKEN_PATTERN = r"(?U)[:=|]|[^\s:=|]+"
_WILDCARD_RUN_PATTERN = r"<\*>(?: <\*>)*+"


def mine_line_templates(
    files_df: DataFrame,
    grammar: LogGrammar = STANDARD_GRAMMAR,
    min_support: float = 0.8,
    min_lines: int = 2,
) -> DataFrame:
    """Return one row per template covering at least ``min_lines`` lines, with ``<*>`` for variable tokens.

    Lines are grouped into families by prefix. A token is constant if at least a ``min_support`` fraction of the family
    has it at the same position, as in frequent-word log clustering (Vaarandi, 2003). Templates with a wildcard and
    mostly unmatched lines get a ``proposed_key`` and a ``proposed_pattern`` for use with ``LogGrammar.extended``.
    """
    shapes_df = materialize(_extract_line_shapes(files_df, grammar))
    template_tokens = transform(
        "tokens",
        lambda token, pos: when(try_element_at("fixed", pos) == token, token).otherwise(
            WILDCARD
        ),
    )
    templates_df = (
        lookup_join(
            shapes_df, _find_constant_tokens(shapes_df, min_support), ["family"]
        )
        .groupBy(
            regexp_replace(
                array_join(template_tokens, " "), _WILDCARD_RUN_PATTERN, WILDCARD
            ).alias("template")
        )
        .agg(
            F.sum("lines").alias("line_count"),
            total(when(~col("is_read"), col("lines"))).alias("unread_lines"),
            F.min("first_seen").alias("first_seen"),
            max_by("example", struct("lines", "example")).alias("example"),
        )
        .where(col("line_count") >= min_lines)
    )
    template = col("template")
    key = null_if_empty(_template_to_key(template))
    needs_rule = (
        (col("unread_lines") * 2 > col("line_count"))
        & template.contains(WILDCARD)
        & key.isNotNull()
    )
    return templates_df.withColumns(
        {
            "proposed_key": when(needs_rule, key),
            "proposed_pattern": when(needs_rule, _template_to_regex(template)),
        }
    )


def learn_log_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine recurring line templates from the text logs and propose parsing rules for unmatched ones."""
    return mine_line_templates(read_table(spark, tables_dir, "text_files", spread=True))


def _extract_line_shapes(files_df: DataFrame, grammar: LogGrammar) -> DataFrame:
    """Mask digits, which no rule distinguishes, and deduplicate lines so that each shape is analysed only once.

    A line's family is its label and separator, falling back to its first token and token count.
    """
    lines_df = files_df.select(
        "arrived_at", explode(split("content", "\n")).alias("line")
    )
    shapes_df = lines_df.groupBy(
        regexp_replace("line", "[0-9]", "9").alias("shape")
    ).agg(
        count("*").alias("lines"),
        F.min("arrived_at").alias("first_seen"),
        strip(F.min("line")).alias("example"),
    )
    shape, tokens = col("shape"), col("tokens")
    label = null_if_empty(
        regexp_replace(regexp_extract(shape, LINE_LABEL, 0), r"\s", "")
    )
    patterns = [grammar.marker_regex, *[rule.regex for rule in grammar.rules]]
    return (
        shapes_df.withColumn(
            "tokens", regexp_extract_all(shape, lit(_TOKEN_PATTERN), 0)
        )
        .where(col("example") != "")
        .withColumn(
            "family", coalesce(label, concat_ws(" ", get(tokens, 0), size(tokens)))
        )
        .withColumn("is_read", any_of(shape.rlike(pattern) for pattern in patterns))
        .drop("shape")
    )


def _find_constant_tokens(shapes_df: DataFrame, min_support: float) -> DataFrame:
    """Return each family's ``fixed`` map from position to constant token. Tokens containing digits are excluded."""
    tokens_df = shapes_df.select(
        "family", "lines", posexplode("tokens").alias("place", "token")
    )
    counts_df = tokens_df.groupBy("family", "place", "token").agg(
        F.sum("lines").alias("lines")
    )
    top_tokens_df = get_last_row_per_key(
        counts_df.where(~col("token").contains("9")), ["family", "place"], ["lines"]
    )
    family_sizes_df = shapes_df.groupBy("family").agg(
        F.sum("lines").alias("family_lines")
    )
    return (
        top_tokens_df.join(family_sizes_df, "family")
        .where(col("lines") >= col("family_lines") * min_support)
        .groupBy("family")
        .agg(map_from_entries(collect_list(struct("place", "token"))).alias("fixed"))
    )


def _template_to_key(template: Column) -> Column:
    """Build a snake_case key from the words before the first wildcard."""
    prefix = lower(substring_index(template, WILDCARD, 1))
    return array_join(regexp_extract_all(prefix, lit(r"\p{L}+"), 0), "_")


def _template_to_regex(template: Column) -> Column:
    """Build a regex that matches the template's lines, with a capture group for each wildcard."""

    def token_to_regex(token: Column) -> Column:
        return when(token == WILDCARD, f"({PHRASE})").otherwise(
            regexp_replace(token, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
        )

    return array_join(transform(split(template, " "), token_to_regex), r"\s*")
