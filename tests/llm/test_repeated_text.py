"""Repeated strings and repetitive stretches against brute force, on texts made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lifecart.llm import repeated_strings, repeats

DOCS = "doc_id long, text string, row string, spans int, name string, key int"
#: Null, empty, white space, one long word, a long loop, repeated rows, wide characters.
ODD_TEXTS = [None, "", " \t\n ", "x" * 3000, "ab " * 20_000, "one two", "one two", "é日本語 " * 9]


def documents(spark, texts, keys=None):
    return spark.createDataFrame([(key, text, "clash", 1, "clash", 2) for key, text in zip(keys or range(len(texts)), texts)], DOCS)


def test_suffixes_are_sorted_and_prefixes_measured():
    rng = random.Random(3)
    for size in (1, 2, 30, 200):
        for letters in (1, 2, 20):
            text = bytes(97 + rng.randrange(letters) for _ in range(size))
            data = np.frombuffer(text, np.uint8)
            order = repeated_strings.suffix_order(data, size)
            assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
            for shared, one, two in zip(repeated_strings.common_prefixes(data, order, 8), order, order[1:]):
                same = [a == b for a, b in zip(text[one:one + 8], text[two:two + 8])]
                assert shared >= (same + [False]).index(False)
                assert shared <= (same + [False]).index(False) or one + 8 > size or two + 8 > size


def cut_by_counting(texts, length):
    bodies = [(text or "").encode() for text in texts]
    counts = Counter(body[i:i + length] for body in bodies for i in range(len(body) - length + 1))
    for body in bodies:
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - length + 1):
            if counts[body[i:i + length]] > 1:
                gone[i:i + length] = True
        yield np.frombuffer(body, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("crowd", [64, 4])
def test_repeated_strings_match_counting(spark, monkeypatch, crowd):
    """A small crowd forces groups to be dealt again by longer parts."""
    monkeypatch.setattr(repeated_strings, "CROWD", crowd)
    rng, texts = random.Random(crowd), [*ODD_TEXTS[:4], "é日本語 " * 9]
    common = "".join(rng.choices("abcdefgh ", k=19))
    for _ in range(250):
        text = "".join(rng.choices("abcdefgh ", k=rng.randrange(80)))
        text += common + "".join(rng.choices("ab", k=30)) if rng.random() < 0.5 else ""
        other = rng.choice(texts[4:])
        texts.append(text + (other[rng.randrange(len(other) + 1):][:40] if rng.random() < 0.3 else ""))
    texts += texts[-2:]
    found = {row.doc_id: row for row in repeated_strings.cut_repeats(documents(spark, texts), 20).collect()}
    for key, kept in enumerate(cut_by_counting(texts, 20)):
        assert bytes(found[key].kept) == kept
        assert all(a.end < b.start for a, b in zip(found[key].spans, found[key].spans[1:]))


def test_crowded_groups_are_dealt_again_from_their_pieces(spark, monkeypatch):
    """The texts themselves are cut once, however often a group is dealt again."""
    monkeypatch.setattr(repeated_strings, "CROWD", 4)
    cut_out, sizes = repeated_strings.cut_out, []

    def measured(texts, *others):
        sizes.append(sum(len(row.text) for row in texts.select("text").collect()))
        return cut_out(texts, *others)

    monkeypatch.setattr(repeated_strings, "cut_out", measured)
    rng = random.Random(5)
    own = ["".join(rng.choices("abcdefgh ", k=600)) for _ in range(40)]
    texts = [text + "the common part" + text[::-1][:20] for text in own]
    found = {row.doc_id: bytes(row.kept) for row in repeated_strings.cut_repeats(documents(spark, texts), 20).collect()}
    assert [found[key] for key in range(40)] == list(cut_by_counting(texts, 20))
    assert len(sizes) > 1 and all(size < sizes[0] / 4 for size in sizes[1:])


def test_repeated_keys_and_empty_tables(spark):
    texts = ["the quick brown fox jumps", "another text that shares nothing", "the quick brown fox jumps"]
    rows = repeated_strings.cut_repeats(documents(spark, texts, [1, 1, 2]), 10).collect()
    assert sorted(bytes(row.kept) for row in rows) == [b"", b"", texts[1].encode()]
    assert repeated_strings.cut_repeats(documents(spark, []), 10).count() == 0
    rows = repeats.collapse_repeats(documents(spark, ["a a a a a a", "a b", None], [1, 1, None])).collect()
    assert sorted((row.collapsed, len(row.runs)) for row in rows) == [("", 0), ("a", 1), ("a b", 0)]
    assert repeats.collapse_repeats(documents(spark, [])).count() == 0


def runs_by_comparing(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_comparing_every_period(spark):
    rng, texts = random.Random(8), list(ODD_TEXTS)
    texts[4] = "ab c " * 300
    for _ in range(700):
        words = [str(rng.randrange(rng.choice((1, 2, 3, 5)))) for _ in range(rng.randrange(60))]
        texts.append(" ".join(words[:rng.randrange(1, 12)] * rng.randrange(9) + words))
    rows = {row.doc_id: row for row in repeats.collapse_repeats(documents(spark, texts)).collect()}
    for key, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_by_comparing(words)
        assert [tuple(run) for run in rows[key].runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert rows[key].collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_only_texts_that_may_have_runs_are_joined(spark):
    rng = random.Random(9)
    texts = [" ".join(str(rng.randrange(4)) for _ in range(rng.randrange(40))) for _ in range(500)]
    plain = [" ".join(f"w{i}" for i in rng.sample(range(5000), 300)) for _ in range(100)]
    rows = pa.RecordBatch.from_pydict({"text": pa.array([text.encode() for text in texts + plain])})
    joined, others = ([text.decode() for batch in repeats.may_repeat([rows], wanted) for text in batch["text"].to_pylist()] for wanted in (True, False))
    assert sorted(joined + others) == sorted(texts + plain)
    assert {text for text in texts if runs_by_comparing(text.split())} <= set(joined)
    assert not set(joined) & set(plain)


def test_long_loops_across_tiles(spark):
    loop = " ".join(f"w{i}" for i in range(777))
    texts = [f"start {' '.join([loop] * 30)} end", ODD_TEXTS[4]]
    rows = {row.doc_id: row for row in repeats.collapse_repeats(documents(spark, texts)).collect()}
    assert [tuple(run) for run in rows[0].runs] == [(1, 777 * 30, 777)]
    assert rows[0].collapsed == f"start {loop} end"
    assert [tuple(run) for run in rows[1].runs] == [(0, 20_000, 1)]
