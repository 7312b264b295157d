"""Test license scanning against a naive word-by-word search and handwritten cases."""

import random
import re

from newsledger.llm import queries
from newsledger.llm.license_templates import LICENSE_NAMES, LICENSE_TEMPLATES
from newsledger.llm.licenses import scan_licenses
from tests.llm.corpora import documents, generate_text, read_sample_rows
from tests.support import assert_rows, get_physical_plan

NAME_COLUMNS = "doc_id n_words n_base first_word last_word base_labels"


def find_license_mentions(rows):
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            pos: label
            for name, label in LICENSE_NAMES.items()
            for pos in range(len(words))
            if words[pos : pos + len(name.split())] == name.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        yield doc_id, len(words), len(matches), min(matches, default=None), max(
            matches, default=None
        ), labels


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(1)
    fragments = [
        "GNU general",
        "public",
        "License",
        "mit",
        "MİT",
        "apache",
        "CC",
        "by",
        "é",
        "😀",
        "\x7f",
        "\x80",
    ]
    fragments.append("gnu_general-public\nlicense")
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", "", "\xa0"])
            for _ in range(25)
        )
        for _ in range(200)
    ]
    rows = [
        *enumerate([*texts, None, "", "...", "cc", "mit license " * 3_000]),
        (None, "cc by"),
        (3, texts[3]),
    ]
    assert_rows(
        scan_licenses(documents(spark, rows)), NAME_COLUMNS, find_license_mentions(rows)
    )


def test_query_scans_sample_without_python_udfs_or_joins(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scanned_df = queries.license_scan(spark, data_dir)
    assert_rows(
        scanned_df,
        NAME_COLUMNS,
        find_license_mentions(
            read_sample_rows(data_dir, "documents", "doc_id", "text")
        ),
    )
    assert not re.search("Python|Arrow|Pandas|Join", get_physical_plan(scanned_df))


def test_finds_every_notice_embedded_in_text(spark):
    rng = random.Random(2)
    rows = [
        (n, f"{generate_text(rng, n)} {template.text}. {generate_text(rng, 9)}")
        for n, template in enumerate(LICENSE_TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert (1.0, LICENSE_TEMPLATES[row.doc_id].label, row.doc_id) in row.notices
        assert set(row.labels.split(",")) >= {
            LICENSE_TEMPLATES[row.doc_id].label,
            *filter(None, row.base_labels.split(",")),
        }


def test_notice_matching_tolerates_edits_but_requires_word_order_and_key_phrases(spark):
    notice = next(
        template.text for template in LICENSE_TEMPLATES if template.label == "bsd"
    )
    texts = [
        notice.replace("Redistribution and", "").replace(
            "modification,", "any further modification"
        ),
        notice.replace("are permitted", "are not permitted"),
        "source and binary forms are permitted " + " ".join(reversed(notice.split())),
        "Ask about the MIT license.",
        "Licensed under CC BY-NC 4.0.",
    ]
    actual = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [row.labels for row in actual] == ["bsd", "", "", "mit", "cc-by,cc-by-nc"]
    assert 0.7 <= actual[0].score < 1 and [row.score for row in actual[1:]] == [
        0,
        0,
        0.5,
        1,
    ]
