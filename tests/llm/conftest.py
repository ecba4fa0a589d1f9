import re

import pytest

#: Odd texts: null, empty, white space only, repeats, other scripts, one long word, one long text.
ODD_TEXTS = [
    None, "", "  \n\t ", "one", "a b c d e f g h i j k l", "a b c d e f g h i j k l",
    "ÄÖ  ü\n\nß #* ß|ß ÄÖ  ü", "x" * 3000, " ".join(f"w{i % 700}" for i in range(30_000)),
    " ".join(f"w{i}" for i in range(5, 65)), "zz " + " ".join(f"w{i}" for i in range(5, 65)) + " yy yy\nlast line\nlast line",
]


def words_of(text, pattern=r"[^\x20\x09-\x0D]+", lower=False):
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(pattern, text)


@pytest.fixture
def odd_docs(spark):
    """Odd texts under a null source and language too, one row without an id and a column that clashes with results."""
    rows = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, -1) for i, t in enumerate(ODD_TEXTS)]
    rows.append((None, "a b c d e f g h i j k l", "en", "s", -1))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long").repartition(3)
