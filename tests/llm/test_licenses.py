"""Test license notice detection and license file inheritance. All file trees are synthetic."""

import textwrap

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text
from wardline.llm.licenses.scan import UNRECOGNIZED, scan_licenses
from wardline.llm.licenses.templates import ALL_RIGHTS_RESERVED, TEMPLATES


def longest_template(spdx_id):
    return max(
        (text for template_id, text in TEMPLATES if template_id == spdx_id), key=len
    )


def to_block_comment(text):
    wrapped = textwrap.indent(textwrap.fill(text, 60), " * ")
    return f"/*\n * Copyright 2031 Nobody\n *\n{wrapped}\n */"


def scan(spark, rows):
    files = documents(spark, rows).withColumnsRenamed(
        {"lang": "repo", "source": "path"}
    )
    return scan_licenses(files)


def test_detects_reworded_wrapped_and_embedded_notices(spark):
    reworded = (
        longest_template("GPL-3.0")
        .replace("This program", "Widget")
        .replace("License,", "License")
    )
    cases = {
        f"{to_block_comment(longest_template('Apache-2.0'))}\n{generate_text(200, 0)}": [
            "Apache-2.0"
        ],
        to_block_comment(reworded): ["GPL-3.0"],
        to_block_comment(longest_template("LGPL-2.1")): ["LGPL-2.1"],
        f"{generate_text(30_000, 1)}\nThis code is released under the MIT license\n{generate_text(99, 2)}": [
            "MIT"
        ],
        f"All rights reserved.\n\n{longest_template('BSD-2-Clause')}": ["BSD-2-Clause"],
        f"{longest_template('BSD-2-Clause')}\n\n3. {longest_template('BSD-3-Clause')}": [
            "BSD-3-Clause"
        ],
        "# SPDX-License-Identifier: ISC\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        "They lost their driving license under the old law.\nThe general public agreed.": [],
    }
    rows = [*enumerate(cases), *edge_case_rows(1000)]
    actual = scan(spark, rows).select("doc_id", "own_licenses")
    assert_same_rows(actual, [(doc_id, cases.get(text, [])) for doc_id, text in rows])


def test_inherits_from_nearest_license_file_in_same_repo(spark):
    files = [
        ("a", "LICENSE", longest_template("MIT"), "MIT", "LICENSE"),
        ("a", "src/deep/main.py", None, "MIT", "LICENSE"),
        ("a", "src/license.py", "import os", "MIT", "LICENSE"),
        ("a", "src/mine.py", "All rights reserved.", "MIT", "LICENSE"),
        (
            "a",
            "src/own.py",
            to_block_comment(longest_template("ISC")),
            "ISC",
            "src/own.py",
        ),
        (
            "a",
            "lib/COPYING.txt",
            longest_template("GPL-2.0"),
            "GPL-2.0",
            "lib/COPYING.txt",
        ),
        ("a", "lib/Licence", "Ask us first.", UNRECOGNIZED, "lib/Licence"),
        *[("a", "./lib//x/y.c", "", "GPL-2.0", "lib/COPYING.txt")] * 2,
        ("a", "library/z.c", "", "MIT", "LICENSE"),
        ("a", "closed/LICENSE.md", "Ask us first.", UNRECOGNIZED, "closed/LICENSE.md"),
        ("a", "closed/z.c", "", UNRECOGNIZED, "closed/LICENSE.md"),
        ("a", None, "", "MIT", "LICENSE"),
        ("b", "src/main.py", "", None, None),
        ("b", "notes", "All rights reserved.", ALL_RIGHTS_RESERVED, "notes"),
        (None, "LICENSE-ISC", longest_template("ISC"), "ISC", "LICENSE-ISC"),
        (None, "LICENSE-MIT", longest_template("MIT"), "MIT", "LICENSE-MIT"),
        (None, "x", "", "ISC", "LICENSE-ISC"),
    ]
    actual = scan(spark, [(None, text, repo, path) for repo, path, text, _, _ in files])
    assert_same_rows(
        actual.select("repo", "path", "license", "stated_in", "inherited"),
        [
            (repo, path, license_id, stated_in, stated_in not in (None, path))
            for repo, path, _, license_id, stated_in in files
        ],
    )
