import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, found string, score double"


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents: prose, near and exact copies, junk, null, empty and
    very long texts, a repeated row, and columns named like results."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    texts = [prose(rng.randint(30, 120)) for _ in range(40)]
    texts += [texts[0], texts[1] + " One more.", texts[2][:400] + " " + prose(30), "\n".join([texts[3], texts[3]]), prose(9000)]
    texts += [None, "", " \n ", "short", "日本語のテキスト ١٢٣ é", "a " * 300, "x" * 5000, "### $$$ %%% " * 40]
    rows = [(i, text, "en" if i % 2 else None, "s", "clash", 1.0) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
