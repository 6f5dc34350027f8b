"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthline.sources.scratch import create_local_dataframe

_COMMON_WORDS = "the of and to a in is that it was".split()
_SYLLABLES = "ka lo mi ren sto é ü tha vin dor pel qua".split()


def generate_text(num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        stem = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return {0: stem.capitalize(), 11: f"{stem}."}.get(position % 12, stem)

    return " ".join(map(generate_word, range(num_words)))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "  É\N{NO-BREAK SPACE}é \0 🏠\N{IDEOGRAPHIC SPACE}家 \x1c x\n",
    "la " * 300,
    "z" * 20_000,
    generate_text(30_000, seed=99),
    generate_text(40, seed=98),
    generate_text(40, seed=98),
]

# Names that collide with intermediate and output columns, or that require quoting.
_CONFLICTING_COLUMNS = """id node row count words marks classes score predicted n_words n_tokens kept_text block language length
    bucket digest vector fingerprint component_id token_ids pii_spans _key _0 a.b""".split()


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. By default, IDs are sequential from 0."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return (
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
        .withColumn("lang", lit("xx"))
        .repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column's values, or tuples for multiple columns, sorted by the DataFrame's first column."""
    sorted_rows = df.orderBy(df.columns[0]).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in sorted_rows]


def connected_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= (right_component := components[right])
            for node in right_component:
                components[node] = components[left]
    return [min(component) for component in components]
