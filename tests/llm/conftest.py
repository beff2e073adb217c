import random

import pytest


def prose(seed, words, vocabulary=4000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: nulls, empty and long texts, a repeated row and clashing column names."""
    rows = [(1, prose(1, 80), "en", "a"), (2, None, "en", "a"), (3, "", None, "b"), (4, " \n\t ", "de", None),
            (5, prose(5, 30_000), "de", "b"), (6, prose(6, 40), None, None), (6, prose(6, 40), None, None),
            (7, "one", "en", "a"), (8, "héllo wörld <|endoftext|> ñandú  two   spaces \n", "es", "a")]
    rows = [(*r, None if r[1] is None else len(r[1]), "x", 0, "y") for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "kept string, size int, topic string")
