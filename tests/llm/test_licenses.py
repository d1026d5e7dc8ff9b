import time
from pathlib import Path

import pytest

from quayside.llm.licenses import known_licenses, scan_licenses


def test_whole_texts_and_notices(spark, odd_docs):
    known = known_licenses(spark)
    mit = next(r.text for r in known.collect() if r.license == "MIT" and "Permission" in r.text)
    # Made-up variants of one licence: other case, line breaks, owner and spelling.
    other = "THE " + mit.upper().replace(". ", ".\n").replace("SUBLICENSE", "SUB-LICENCE")
    docs = [(1, f"Copyright (c) 2020 Some One\n\n{mit}"), (2, other.removeprefix("THE ")), (3, mit + " More terms."), (4, "Words.\nReleased under the MIT licence\nLicensed under CC BY 4.0.\nEnd."), (5, None)]
    got = {r.doc_id: (r.license, r.notices) for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), known).collect()}
    assert got == {1: ("MIT", []), 2: ("MIT", []), 3: (None, []), 4: (None, ["CC-BY-4.0", "MIT"]), 5: (None, [])}
    assert scan_licenses(odd_docs, known).count() == odd_docs.count()
    assert scan_licenses(odd_docs, known.limit(0)).where("license is not null").count() == 0


SYSTEM_TEXTS = Path("/usr/share/common-licenses")
LONG = {"Apache-2.0": "Apache-2.0", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0"}
LONG |= {"MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "GFDL-1.2": "GFDL-1.2", "GFDL-1.3": "GFDL-1.3", "CC0-1.0": "CC0-1.0", "Artistic": "Artistic-1.0-Perl"}


@pytest.mark.skipif(not SYSTEM_TEXTS.is_dir(), reason="the system has no licence texts")
def test_whole_texts_of_long_licenses(spark):
    texts = {name: (SYSTEM_TEXTS / file).read_text("utf-8") for file, name in LONG.items() if (SYSTEM_TEXTS / file).exists()}
    docs = [(name, text) for name, text in texts.items()]
    docs += [(name, texts[name].split("END OF TERMS AND CONDITIONS")[0] + "END OF TERMS AND CONDITIONS\n") for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0")]
    got = scan_licenses(spark.createDataFrame(docs, "doc_id string, text string"), known_licenses(spark)).collect()
    assert len(got) == len(docs) and all(r.license == r.doc_id for r in got)


def test_long_runs_of_signs_take_no_longer_than_text(spark):
    mit = next(r.text for r in known_licenses(spark).collect() if r.license == "MIT" and "Permission" in r.text)
    runs = ["\n" * 1_000_000, "\u2028" * 1_000_000, "-" * 1_000_000, "copyright\n\n" * 100_000]
    docs = spark.createDataFrame([(i, run + mit) for i, run in enumerate(runs)], "doc_id long, text string")
    start = time.monotonic()
    assert [r.license for r in scan_licenses(docs, known_licenses(spark)).orderBy("doc_id").collect()][:3] == ["MIT"] * 3
    assert time.monotonic() - start < 60
