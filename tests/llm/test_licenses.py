"""Tests that license detection tolerates cosmetic changes but rejects changes in wording."""

from __future__ import annotations

import hashlib
import re
import textwrap
from itertools import combinations
from pathlib import Path
from random import Random

import pytest
import regex

from tests.llm.support import EDGE_CASE_ROWS, column, documents
from tests.support.compare import assert_rows, collect_rows
from trovemart.llm import licenses, queries
from trovemart.llm.license_texts import FULL_TEXTS, HEADERS, MIT, iter_license_texts

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def format_as_comment(text: str, width: int) -> str:
    return "\n *\n".join(
        textwrap.indent(textwrap.fill(paragraph, width), " * ")
        for paragraph in text.split("\n\n")
    )


def plain_lines(text: str) -> list[str]:
    text = regex.sub(f"(?im){licenses.IGNORED_PREFIX_PATTERN}", "", text).lower()
    text = regex.sub(
        r"[^\p{L}\p{N}\n]",
        "",
        regex.sub(f"(?s){licenses.HOLDER_PATTERN}", r"\1\2\3", text).replace(
            "&", "and"
        ),
    )
    for variant, canonical in licenses.EQUIVALENT_SPELLINGS.items():
        text = text.replace(variant, canonical)
    return [
        stripped
        for line in text.split("\n")
        if (stripped := line.removeprefix("allrightsreserved"))
    ]


def run_license_scan(spark, texts: list[str]) -> list[tuple]:
    result = licenses.scan_licenses(
        documents(spark, enumerate(texts)), licenses.builtin_catalogue(spark)
    )
    return [row[1:] for row in sorted(collect_rows(result))]


def test_detects_licenses_in_source_files(spark):
    # The copyright holders and code snippets are synthetic.
    bsd = FULL_TEXTS["BSD-3-Clause"]
    bsd_with_holder = bsd.replace("the copyright holder", "Nobody, Inc.").replace(
        "COPYRIGHT HOLDER OR CONTRIBUTORS", "FIRM"
    )
    cases = {
        f"{MIT}\nint main() {{}}": "MIT",
        f"/* Copyright 2031 Nobody\n * All rights reserved.\n *\n{format_as_comment(bsd, 70)}\n */\nint x;": "BSD-3-Clause",
        "Copyright 2031 Some One. Licensed under the MIT License.": "MIT",
        f"Copyright (c) 2031 S. One, Inc. All rights reserved. {' '.join(MIT.split())}": "MIT",
        bsd_with_holder: "BSD-3-Clause",
        "# SPDX-License-Identifier: GPL-3.0-only\npass": "GPL-3.0-only",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "// Copyright 2031 Nobody. All rights reserved.\nint x;": "LicenseRef-All-Rights-Reserved",
    }
    assert [names for _, names, _ in run_license_scan(spark, list(cases))] == [
        [name] for name in cases.values()
    ]


def test_license_scan_matches_brute_force(spark):
    license_by_text = {
        "".join(plain_lines(text)): name for name, text in iter_license_texts()
    }
    rng = Random(0)
    parts = [
        *FULL_TEXTS.values(),
        *HEADERS.values(),
        MIT[:-40],
        "Released under the ISC License.",
        "x = 1",
        "© Nobody",
    ]
    texts = [
        "\n\n".join(
            format_as_comment(part, 40 + n) for part in rng.sample(parts, n % 4)
        )
        for n in range(60)
    ]
    expected = []
    for lines in map(plain_lines, texts):
        spans = {
            "".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        digest = hashlib.sha256("".join(lines).encode()).hexdigest()
        expected.append(
            (
                digest,
                sorted(
                    {license_by_text[span] for span in spans & license_by_text.keys()}
                ),
            )
        )
    assert [row[:2] for row in run_license_scan(spark, texts)] == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="The system keeps no licence texts."
)
def test_detects_standalone_and_embedded_long_licenses(spark):
    license_by_file = {
        "Apache-2.0": "Apache-2.0",
        "CC0-1.0": "CC0-1.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    license_by_file |= {"LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0"}
    texts = [(SYSTEM_LICENSES / filename).read_text() for filename in license_by_file]
    result = run_license_scan(
        spark,
        [
            *texts,
            *(f"A program\n{textwrap.indent(text, '# ')}\npass" for text in texts),
        ],
    )
    expected = [
        ([name], scope)
        for scope in ("document", "passage")
        for name in license_by_file.values()
    ]
    # The appendix of the GPL quotes its own standard header.
    expected[-4][0].append("GPL-3.0-or-later")
    assert [row[1:] for row in result] == expected


def test_license_scan_tolerates_only_cosmetic_changes(spark):
    bsd = FULL_TEXTS["BSD-3-Clause"]
    # The copyright holders and modified licenses are synthetic.
    cases = [(text, [name], "document") for name, text in FULL_TEXTS.items()]
    cases += [
        (f"/*\n{format_as_comment(MIT, width)}\n */", ["MIT"], "document")
        for width in range(30, 80)
    ]
    cases += [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2031 Nobody\r\n© Anybody\r\n{MIT.upper()}",
            ["MIT"],
            "document",
        ),
        (
            MIT.replace("sublicense", "sub-licence")
            .replace(" and ", " & ")
            .replace('"', "”"),
            ["MIT"],
            "document",
        ),
        (
            "Copyright Nobody\nAll rights reserved.\n\n" + re.sub(r"\d\.", "*", bsd),
            ["BSD-3-Clause"],
            "document",
        ),
        (
            bsd.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR").replace(
                "2.", "(ii)"
            ),
            ["BSD-3-Clause"],
            "document",
        ),
        (
            format_as_comment(HEADERS["Apache-2.0"] + "\n\nmore", 60) + "\nint x;",
            ["Apache-2.0"],
            "paragraph",
        ),
        (
            "a\n// SPDX-License-Identifier: MIT\nlicenced under cc by 4.0\nb",
            ["CC-BY-4.0", "MIT"],
            "line",
        ),
        (MIT.replace("is hereby granted", "is not granted"), [], None),
        (MIT + " No commercial use.", [], None),
        ("It is not released under the MIT License.", [], None),
        ("Copyright 2031 Nobody", [], None),
    ]
    catalogue = licenses.build_catalogue(licenses.builtin_licenses(spark))
    docs = documents(
        spark, [*enumerate((text for text, _, _ in cases), 1_000), *EDGE_CASE_ROWS]
    )
    expected = [(doc_id, *match) for doc_id, (_, *match) in enumerate(cases, 1_000)]
    expected += [(doc_id, [], None) for doc_id, _ in set(EDGE_CASE_ROWS)]
    assert_rows(licenses.scan_licenses(docs, catalogue).drop("digest"), expected)


def test_catalogue_from_directory_works_without_broadcast(spark, as_if_large, tmp_path):
    for name, text in {
        "Own-1.0": "Do as you like.",
        "Twin": "DO AS YOU LIKE",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalogue = licenses.build_catalogue(licenses.read_licenses(spark, str(tmp_path)))
    result = licenses.scan_licenses(
        documents(spark, enumerate(["do as\nyou like!", "!"])), catalogue
    )
    assert_rows(result.select("doc_id", "licenses"), [(0, ["Own-1.0"]), (1, [])])


def test_identifies_all_sample_notices_without_python_udfs(spark, sample_dir, capsys):
    license_by_suffix = {
        "General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "MIT License.": "MIT",
        "Apache License, Version 2.0.": "Apache-2.0",
    }
    expected = [
        (
            doc_id,
            next(
                (
                    name
                    for suffix, name in license_by_suffix.items()
                    if text.endswith(suffix)
                ),
                None,
            ),
        )
        for doc_id, text in column(sample_dir, "documents", "text").items()
    ]
    result = queries.license_scan(spark, sample_dir)
    assert_rows(result.select("doc_id", "license"), expected)
    result.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
