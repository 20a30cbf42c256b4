"""Test license detection on synthetic files."""

from __future__ import annotations

import textwrap
from pathlib import Path

import pytest

from learnscope.llm.license_texts import LICENSE_TEXTS
from learnscope.llm.licenses import (
    load_known_licenses,
    compute_license_digests,
    scan_licenses,
)
from learnscope.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_rows,
    generate_text,
)
from tests.support import collect_rows

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]

# Debian systems install the published texts of common licenses here.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def scan_license_rows(spark, texts, known_licenses=None) -> list[tuple]:
    result_df = scan_licenses(
        make_corpus(spark, make_corpus_rows(texts)), known_licenses
    )
    return collect_rows(result_df.orderBy("doc_id").select("license", "notices"))


def test_matches_on_normalized_full_text_only(spark):
    variants = {
        f"The MIT Licence\r\n\r\nCopyright (c) 2019 A. Nobody\r\n{MIT.upper()}": "MIT",
        textwrap.indent(
            textwrap.fill(MIT.replace("sublicense", "sub-licence"), 17), " * "
        ): "MIT",
        "© Nobody\nAll rights reserved."
        + BSD.replace("holder", "owner").replace("2.", "*"): ("BSD-3-Clause"),
        LICENSE_TEXTS["Apache-2.0"]
        .replace("http", "https")
        .replace('"', "“"): "Apache-2.0",
        MIT.replace("without restriction", "with restriction"): None,
        f"{MIT}\nUse it for good only.": None,
        MIT[:-20]: None,
    }
    assert [name for name, _ in scan_license_rows(spark, variants)] == list(
        variants.values()
    )


def test_identifies_every_built_in_license(spark):
    assert [
        name for name, _ in scan_license_rows(spark, LICENSE_TEXTS.values())
    ] == list(LICENSE_TEXTS)


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no licence files"
)
def test_identifies_full_files_of_long_licenses(spark):
    license_by_filename = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    variants = {}
    for filename, name in license_by_filename.items():
        text = (SYSTEM_LICENSES / filename).read_text()
        variants[text] = name
        variants[textwrap.indent(text.upper().replace("LICENSE", "LICENCE"), "# ")] = (
            name
        )
        variants["".join(text.partition("END OF TERMS AND CONDITIONS")[:2])] = name
        variants[text.replace("royalty-free", "paid", 1)] = None
    assert [name for name, _ in scan_license_rows(spark, variants)] == list(
        variants.values()
    )


def test_custom_digests_extend_built_in_licenses(spark):
    custom_licenses = create_literal_df(
        spark, [("Own", "Do as you like.")], "license string, text string"
    )
    known_licenses = load_known_licenses(spark).union(
        compute_license_digests(custom_licenses)
    )
    assert [
        name
        for name, _ in scan_license_rows(spark, ["do as you like", MIT], known_licenses)
    ] == ["Own", "MIT"]


def test_notices_match_only_full_lines(spark):
    notice = "Released under the MIT License."
    long_text = f"{generate_text(30_000, 0)}\n// {notice}\nlicenced under CC BY-NC 4.0"
    texts = [long_text, f"Not {notice}", notice]
    assert scan_license_rows(spark, texts) == [
        (None, ["CC-BY-NC-4.0", "MIT"]),
        (None, []),
        ("MIT", ["MIT"]),
    ]


def test_handles_duplicate_blank_and_null_custom_licenses(spark):
    rows = [("B", "Do as you like."), ("A", "do as you like")]
    rows += [("blank", "..."), (None, "x"), ("n", None)]
    known_licenses = create_literal_df(spark, rows, "license string, text string")
    assert scan_license_rows(spark, ["Do as\nyou like!", "", "x"], known_licenses) == [
        ("A", []),
        (None, []),
        (None, []),
    ]


def test_edge_case_rows_match_nothing_and_plan_has_no_python_udfs(spark, capsys):
    result_df = scan_licenses(make_corpus(spark, EDGE_CASE_ROWS))
    assert collect_rows(result_df.select("license", "notices")) == [(None, [])] * len(
        set(EDGE_CASE_ROWS)
    )
    assert scan_license_rows(spark, []) == []
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
