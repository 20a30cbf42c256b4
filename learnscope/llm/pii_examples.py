"""Generation of labelled PII training examples from an unannotated corpus.

Passages from the corpus are labelled with their regex matches. Synthetic values are then injected,
many in formats that the regexes miss, along with unlabelled look-alikes as hard negatives.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    pmod,
    regexp_instr,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from learnscope.llm.corpus import hash_sample, text_or_empty
from learnscope.llm.pii_patterns import Span, plain_spans
from learnscope.sources.storage import materialize

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Templates for each PII kind. Placeholders: # is a digit, {n} a number up to 255, {w} a word,
# {t} a top-level domain and {x} a hex string.
PII_TEMPLATES = {
    "email": (
        "{w}@{w}.{t}",
        "{w}.{w}##@{w}.{w}.{t}",
        "{w} at {w} dot {t}",
        "{w}.{w} at {w} dot {t}",
        "{w} [at] {w} [dot] {t}",
        "{w}.## [at] {w}# [dot] {w} [dot] {t}",
        "{w}(at){w}(dot){t}",
        "{w}.{w}[at]{w}.{t}",
    ),
    "ip": ("{n}.{n}.{n}.{n}", "{n}[.]{n}[.]{n}[.]{n}", "{n}.{n}.{n}[.]{n}"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "####.####.####.####",
        "####/####/####/####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "### #### ####",
        "## ## ## ## ##",
        "(+##) ### ### ###",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "####-##-##",
    "####-##-## ##:##:##",
    "##.##.####",
    "####-####",
    "version #.##.#",
    "$#,###.##",
    "### ### ###",
    "ISBN ###-#-##-######-#",
    "(####)",
    "[{n}]",
    "{n}",
    "{x}",
    "@{w}",
    "at {w}",
    "{w} dot",
    "at www.{w}.{t}",
    "{w}.{t}",
)

_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es")
_PASSAGE_CHARS = 120


def label_passages(
    docs_df: DataFrame, max_passages: int = 4096, seed: int = 0
) -> DataFrame:
    """Return up to ``max_passages`` (text, spans) rows, using one passage per hash-sampled text.

    Each passage is taken around its text's first digit, if there is one. For a small corpus, each
    passage is reused with different synthetic values. Empty input gives empty output.
    """
    text = text_or_empty()
    random_start = (
        pmod(xxhash64(text), greatest(length(text) - _PASSAGE_CHARS, lit(1))) + 1
    )
    first_digit_pos = regexp_instr(text, lit("[0-9]"))
    start = when(
        first_digit_pos > 0, greatest(first_digit_pos - _PASSAGE_CHARS // 3, lit(1))
    ).otherwise(random_start)
    passages_df = docs_df.select(
        substr(text, start.cast("int"), lit(_PASSAGE_CHARS)).alias("text")
    )
    sampled_df = materialize(hash_sample(passages_df, max_passages, seed))
    num_variants = max_passages // max(sampled_df.count(), 1)
    schema = StructType.fromDDL(f"text string, spans {SPANS_TYPE}")
    arrow_schema = to_arrow_schema(schema)

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _inject_synthetic_value(
                    passage, random.Random(f"{seed} {variant} {passage}")
                )
                for passage in batch["text"].to_pylist()
                for variant in range(num_variants)
            ]
            yield pa.record_batch(list(zip(*examples)), schema=arrow_schema)

    return sampled_df.mapInArrow(generate_examples, schema)


def generate_synthetic_value(template: str, rng: random.Random) -> str:
    """Fill the template's placeholders with random values."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "{n}": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "{w}": lambda: "".join(
            rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))
        ),
        "{t}": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "{x}": lambda: rng.randbytes(rng.randint(4, 16)).hex(),
    }
    return re.sub(r"#|\{\w\}", lambda match: generators[match[0]](), template)


def _inject_synthetic_value(passage: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert synthetic PII or a hard negative between two words or at either end of the passage.

    Returns the new text and all of its spans.
    """
    spans = plain_spans(passage)
    boundaries = [match.start() for match in re.finditer(r"^|[ .,]\s?|$", passage)]
    insert_pos = rng.choice(
        [
            pos
            for pos in boundaries
            if not any(start < pos < end for _, start, end in spans)
        ]
    )
    kind = rng.choice([*PII_TEMPLATES, "email", "phone", None, None])
    value = generate_synthetic_value(
        rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)), rng
    )
    prefix, suffix = (
        (f"{passage[:insert_pos]} ", passage[insert_pos:])
        if insert_pos
        else ("", f" {passage}")
    )
    shift = len(value) + 1
    spans = [
        (k, start + shift, end + shift) if start >= insert_pos else (k, start, end)
        for k, start, end in spans
    ]
    if kind:
        spans.append((kind, len(prefix), len(prefix) + len(value)))
    return prefix + value + suffix, spans
