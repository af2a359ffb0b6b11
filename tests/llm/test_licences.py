import hashlib
import re
import textwrap

from pyspark.sql.functions import lit

from tests.llm.texts import (
    make_documents_df,
    make_documents_df_with_ids,
    get_physical_plan,
)
from wickline.llm.corpus import read_table
from wickline.llm.licence_texts import iter_licence_texts
from wickline.llm.licences import built_in_catalogue, read_catalogue, scan_licences
from wickline.llm.queries import licence_findings

# The copyright holders and the Tea licence in these tests are fictional.
MIT, BSD = (
    next(text for name, text in iter_licence_texts() if name == spdx_id)
    for spdx_id in ("MIT", "BSD-3-Clause")
)


def scan(spark, texts, catalogue=None):
    findings_df = scan_licences(
        make_documents_df(spark, texts), catalogue or built_in_catalogue(spark)
    )
    return [
        (row.licence, row.licences) for row in findings_df.orderBy("doc_id").collect()
    ]


def test_matching_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    spelling_variant = MIT.replace("sublicense", "sub-licence").replace(
        "COPYRIGHT HOLDERS", "Copyright\nOwners"
    )
    variants = [
        f"MIT License\r\n\r\nCopyright (c) 2031 A. Nobody\r\n\r\n{MIT}",
        "/* © Nobody\n"
        + "".join(f" * {line}\n" for line in textwrap.wrap(MIT.upper(), 30))
        + " */",
        spelling_variant.replace('"', "“").replace("software and", "software &"),
        f"Copyright 2029-2031 Nobody Ltd.\nAll rights reserved.\n\n{re.sub(r'(?m)^\d\.', '*', BSD)}",
    ]
    assert scan(spark, variants) == [("MIT", ["MIT"])] * 3 + [
        ("BSD-3-Clause", ["BSD-3-Clause"])
    ]


def test_matches_only_full_texts_paragraphs_and_lines(spark):
    texts = [
        MIT.replace("without restriction", "for good only"),
        "This is not released under the MIT License.",
        f"{'words ' * 100_000}\n\n{MIT}\n\nmore\nLicensed under CC BY-NC 4.0.\nLicenced under cc-by-nc-4.0",
    ]
    assert scan(spark, texts) == [
        (None, []),
        (None, []),
        (None, ["CC-BY-NC-4.0", "MIT"]),
    ]


def test_file_catalogue_handles_duplicate_and_empty_licence_texts(spark, tmp_path):
    for name, text in {
        "Tea-1.0.txt": "Use it; send tea.",
        "Tea-1.1": "USE IT, SEND TEA",
        "Blank.txt": "--",
    }.items():
        (tmp_path / name).write_text(text)
    actual = scan(
        spark, ["use it\nsend tea!", "..."], read_catalogue(spark, str(tmp_path))
    )
    assert actual == [("Tea-1.0", ["Tea-1.0", "Tea-1.1"]), (None, [])]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "All rights reserved."),
        (3, "A, b"),
        (3, "A, b"),
    ]
    docs = make_documents_df_with_ids(spark, rows).withColumns(
        {name: lit(1) for name in ("licence", "lines", "digest")}
    )
    findings_df = scan_licences(docs, built_in_catalogue(spark))
    assert [
        (row.doc_id, row.text_sha256, len(row.licences))
        for row in findings_df.orderBy("doc_id").collect()
    ] == [
        (doc_id, hashlib.sha256(text).hexdigest(), count)
        for doc_id, text, count in [
            (None, b"all rights reserved", 1),
            (1, b"", 0),
            (2, b"", 0),
            (3, b"a b", 0),
        ]
    ]
    assert "Python" not in get_physical_plan(findings_df)
    assert scan(spark, []) == []


def test_detects_all_licence_notices_in_sample_data(spark, sample_dir):
    expected_df = read_table(spark, sample_dir, "documents").filter(
        r"text RLIKE '(?m)^((This work is l|L)icensed under .*[03]"
        r"|Released under the MIT License|All rights reserved)\\.$'"
    )
    findings = licence_findings(spark, sample_dir).collect()
    assert len(findings) == read_table(spark, sample_dir, "documents").count()
    assert (
        {row.doc_id for row in findings if row.licences}
        == {row.doc_id for row in expected_df.collect()}
        != set()
    )
