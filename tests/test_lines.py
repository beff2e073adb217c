import random
from collections import Counter

from epiflow.operators import lines


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_keys_are_the_second_and_fourth_field(spark):
    # made-up lines of one to seven fields, with padding and blank lines between
    draw, values, want = random.Random(6), ["  ", "\t", ""], Counter()
    for _ in range(500):
        fields = [draw.choice(["", "north", "south", "flu", "cold", "two words"]) for _ in range(draw.randint(1, 7))]
        fields[0] = str(draw.randrange(100))
        values.append(draw.choice(["", " ", "\t"]) + ",".join([*fields, "end"]) + draw.choice(["", "\r", "  "]))
        if len(fields) + 1 >= 4:
            want.update([fields[1], [*fields, "end"][3]])
    assert {r["key"]: r["count"] for r in lines.key_counts(_lines(spark, values)).collect()} == want


def test_empty_input(spark):
    assert lines.key_counts(_lines(spark, [])).count() == 0
    assert lines.reduce_key_counts(_lines(spark, [])).count() == 0


def test_reducing_counts_or_sums_per_key(spark):
    draw = random.Random(7)
    pairs = [(draw.choice(["a", "b b", "ü"]), draw.randrange(1, 9)) for _ in range(300)]
    rows = _lines(spark, [f"{key}\t{value}" for key, value in pairs])
    counted, summed = Counter(key for key, _ in pairs), Counter()
    for key, value in pairs:
        summed[key] += value
    assert {r["key"]: r["count"] for r in lines.reduce_key_counts(rows).collect()} == counted
    assert {r["key"]: r["count"] for r in lines.reduce_key_counts(rows, weighted=True).collect()} == summed


def test_word_count_splits_on_unicode_white_space(spark):
    df = _lines(spark, ["a,b  c c\tA", " a\x1fb"])
    got = {r["word"]: r["count"] for r in lines.word_count(df).collect()}
    assert got == {"a,b": 1, "c": 2, "A": 1, "a": 1, "b": 1}
