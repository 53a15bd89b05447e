"""License scanning: a fuzzy search for short notices that tolerates typos and OCR errors.

Each notice is split into ``max_edits + 1`` seeds. Exact seed matches locate candidates, which are
then verified with the ``regex`` library's bounded-error fuzzy matching.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from halfstar.llm.expressions import text_or_empty
from halfstar.llm.kernels.notices import Notice, NoticeScanner, normalize
from halfstar.llm.rows import with_fields

# License names matched as exact phrases anywhere in a text, mapped to their license family label.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Common license abbreviations, which are also the prefixes of their SPDX identifiers.
SHORT_NAMES = (
    "MIT Apache GPL LGPL AGPL GFDL MPL EPL BSD ISC BSL BUSL SSPL Unlicense CC0".split()
)

# Creative Commons license abbreviations, mapped to their full names.
CREATIVE_COMMONS = {
    "CC BY": ["Attribution"],
    "CC BY-SA": ["Attribution-ShareAlike"],
    "CC BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "CC BY-NC": ["Attribution-NonCommercial"],
    "CC BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "CC BY-NC-ND": [
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ],
}


def _notices_by_name() -> Iterator[Notice]:
    for name in (*SHORT_NAMES, *CREATIVE_COMMONS):
        label = name.lower().replace(" ", "-")
        yield Notice(label, f"SPDX-License-Identifier: {name}")
        if name in SHORT_NAMES:
            yield Notice(label, f"under the {name} License", 1, name)
        else:
            yield Notice(label, f"licensed under {name}", 1, name)
            yield Notice(label, "CC BY 4.0" if name == "CC BY" else name)
        for full_name in CREATIVE_COMMONS.get(name, ()):
            yield Notice(label, f"Creative Commons {full_name}", 2 + ("-" in full_name))
            if "-" in full_name:
                yield Notice(label, full_name, 1)


# Standard notice text for common licenses.
NOTICES = (
    *_notices_by_name(),
    Notice("mit", "under the MIT License", 2, "MIT"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person", 4),
    Notice("apache", "under the Apache License", 2),
    Notice("apache", "Apache License, Version 2.0", 2),
    Notice("gpl", "GNU General Public License", 2),
    Notice("lgpl", "GNU Lesser General Public License", 3),
    Notice("agpl", "GNU Affero General Public License", 3),
    Notice("gfdl", "GNU Free Documentation License", 3),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("epl", "Eclipse Public License", 2),
    Notice("bsl", "Boost Software License", 2, "Boost"),
    Notice("busl", "Business Source License", 2),
    Notice("sspl", "Server Side Public License", 2),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice(
        "isc", "Permission to use, copy, modify, and/or distribute this software", 4
    ),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
    Notice("cc0", "CC0 1.0 Universal", 1, "CC0"),
    Notice("proprietary", "All rights reserved", 1),
)

_FINDINGS_SCHEMA = """
    n_words long,
    mentions array<struct<label: string, word: long>>,
    notices array<struct<label: string, start: int, end: int, edits: int, score: double>>
"""


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Add ``n_words``, license name ``mentions`` and matched ``notices`` for each text.

    Matching is word-based and ignores ASCII case, punctuation and whitespace. A mention has a
    ``label`` and the zero-based index of its first ``word``. A notice has a ``label``, ``start``
    and exclusive ``end`` code point offsets in the original text, the number of ``edits``, and a
    ``score``, the fraction of its wording that matched without edits. When notices overlap, the
    longest and closest match is kept, with ties broken by position and then by label.

    A null or empty text has no words and no matches. Each row is scanned independently on its full
    text, so there is no shuffle, and IDs and duplicate rows do not affect the result. Existing
    columns with the same name as an output column are overwritten. Empty input produces empty
    output.
    """
    for notice in notices:
        if (
            not 0
            <= 2 * notice.max_edits
            < len(normalize(notice.wording).replace(" ", ""))
        ):
            raise ValueError(
                f"{notice} must leave more than half of its characters unedited"
            )
    notices, names = tuple(notices), dict(names)

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = NoticeScanner(notices, names)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], arrow_type)

    arrow_type = to_arrow_type(scan.returnType)
    return with_fields(docs, scan(text_or_empty()))
