import re

import pytest

BREAKS = r"[\x20\x09-\x0D]+"

# Made-up texts for the tests: null, empty, blank, repeated, odd and very long.
ODD_TEXTS = [None, "", " \t\n", "One", "one", "a b", "a  b", "a\tb ", " ", "x" * 50_000, "w " * 60_000, "é\x00 ü", "🙂 don't 123", "It's  2 o'clock\r\n"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, null ids and sources, repeated rows and extra columns."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, i, "extra") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[3], rows[3], (None, "One", "s1", 1, None), (None, "alone in here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long, hash string")


def words(text):
    """Lower-cased words of a text, as the operators define them."""
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(BREAKS, lowered) if w]
