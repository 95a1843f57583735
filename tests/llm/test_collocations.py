import random
import re
from collections import Counter, defaultdict

import pytest

from tonality.llm.collocations import Limits, find_collocations
from tonality.llm.phrase_trie import PhraseTrie


def expected(rows, least, top, longest=5):
    """Plain restatement with a counter of all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        several = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in several.items() for i in range(len(p))
                   for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in several.items():
            if p not in covered:
                score, cut = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k)
                                 for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    choose = random.Random(3)
    words = "the of New york a new  York\tcity é É red-hot 東京 x\x1cy b c d".split(" ")
    marks = ["", "", "", "", ".", ",", "\n", "\r", "!", " ; "]
    texts = [(choose.choice(["en", "de", None, "und"]), " ".join(
        choose.choice(words) + choose.choice(marks) for _ in range(choose.randrange(120))))
        for _ in range(300)]
    return [*texts, ("en", None), ("fr", ""), ("fr", " \t\n"), ("en", "one two three four five six " * 900),
            ("en", "q " * 5000), ("en", "z" * 10000)]


@pytest.mark.parametrize("limits,filter_bits", [
    (Limits(), 27), (Limits(200, 50, 60), 15), (Limits(1000, 300, 10_000), 16)])
def test_matches_plain_counts(spark, rows, limits, filter_bits):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    result = find_collocations(docs, least_count=8, top=60, filter_bits=filter_bits,
                               limits=limits)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    wanted = expected(rows, 8, 60)
    assert len(wanted) > 100 and sorted(map(tuple, result.collect())) == wanted


def test_no_texts(no_docs):
    assert find_collocations(no_docs, lang_column="bucket").count() == 0


@pytest.mark.parametrize("burst,depth", [(1, 1), (2, 3), (10, 2), (10_000, 3)])
def test_trie_counts_and_gives_back_whole_subtrees(burst, depth):
    choose = random.Random(5)
    phrases = [b"".join(choose.randrange(6).to_bytes(4, "little")
                        for _ in range(choose.randrange(1, 6))) for _ in range(3000)]
    trie, wanted = PhraseTrie(burst, depth), Counter(phrases)
    for phrase in phrases:
        trie.add(phrase, 1)
    assert trie.entries == len(wanted)
    part = dict(trie.take_largest(len(wanted) // 2))
    assert 0 < trie.entries <= len(wanted) // 2
    rest = dict(trie.take_largest(0))
    assert not trie.entries and not part.keys() & rest.keys()
    assert all(p[:4] == first for first, found in (part | rest).items() for p, _ in found)
    assert dict(each for found in (part | rest).values() for each in found) == wanted
