"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerpress import llm
from tickerpress.llm.tables import DOCUMENTS_SCHEMA
from tickerpress.plans.statements import load_statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "12 345 !!!",
    "It's   they'LL we've 'd ''s ?'t",
    "non\u00a0breaking\u3000\u3000wide \u0085 \x1cseparator\x00nul",
    "Straße İstanbul ΟΔΟΣ e\u0301 日本語のテキスト 😀👍🏽 ²½Ⅷ",
    "a <|endoftext|>  <|endoftext|>'s <|endoftext",
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id item size digest tokens node anchor root key bucket chain record prediction identity dropped document lines "
    "survivors staying label rate _source_rate kept component_id findings"
).split()


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba ko ri su ne ta lo mi"
) -> str:
    """Generate random words from ``syllables``, with about one word in five being "the"."""
    syllable_list = syllables.split()
    return " ".join(
        "the" if rng.random() < 0.2 else "".join(rng.choices(syllable_list, k=4))
        for _ in range(n_words)
    )


def mutate_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def build_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the ``documents`` schema, filling missing trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(DOCUMENTS_SCHEMA))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(build_document_table(rows), DOCUMENTS_SCHEMA)


def write_documents(
    data_dir: Path, rows: Iterable[tuple], labels: Sequence[tuple] = ()
) -> str:
    pq.write_table(build_document_table(rows), data_dir / "documents.parquet")
    schema = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def add_conflicting_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns that could collide with operator columns, each holding its own name as a literal."""
    return docs.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "a.b c", *extra_cols)}
    )


def conflicting_columns_preserved(result: DataFrame) -> bool:
    return all(
        row[name] == name
        for row in result.collect()
        for name in (*CONFLICTING_COLUMNS, "a.b c")
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(map(tuple, rows), key=repr)


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
    )
    return pa.table(connection.sql(load_statement(name, Path(llm.__file__).parent)))


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_similarity_clusters(
    sets: Sequence[tuple[int | None, set]], threshold: float
) -> list[tuple]:
    """Cluster sets by all-pairs Jaccard similarity and return ``(id, set size, component, kept)`` rows."""
    valid_sets = [
        (doc_id, items) for doc_id, items in sets if doc_id is not None and items
    ]
    min_jaccard = Fraction(str(threshold))
    roots = reference_connected_components(
        (i, j)
        for (i, a), (j, b) in combinations(valid_sets, 2)
        if len(a & b) >= min_jaccard * len(a | b)
    )
    return sort_rows(
        (
            doc_id,
            len(items),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, items in sets
    )
