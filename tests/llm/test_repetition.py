import re

from tonality.llm.repetition import judge_repetition, measure_repetition


def covered(words, width):
    """Words inside windows that occur twice or more."""
    windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    seen = {w for w in windows if windows.count(w) > 1} if len(windows) < 1000 else None
    if seen is None:
        counts = {}
        for window in windows:
            counts[window] = counts.get(window, 0) + 1
        seen = {w for w, n in counts.items() if n > 1}
    return len({i + j for i, w in enumerate(windows) if w in seen for j in range(width)})


def test_measures_match_plain_counts(docs, texts):
    rows = measure_repetition(docs).collect()
    found = sorted((r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                    r.n_repeat_words, r.n_long_repeat_words) for r in rows)
    want = []
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want.append((i or -1, len(words), sum(map(len, words)),
                     sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
                     covered(words, 3), covered(words, 20)))
    assert found == sorted(want)


def test_longest_repeat_and_runs(spark):
    text = "a b c d e a b c d f a b c"
    row = measure_repetition(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                             long_repeat=4).first()
    assert row.longest_repeat == 4
    assert [(run.start, run.length) for run in row.repeats] == [(0, 4), (5, 4)]


def test_verdicts(spark):
    clean = " ".join(f"w{i}" for i in range(300))
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, clean), (2, "too short"), (3, "spam ham eggs " * 100),
            (4, f"{passage} {clean} {passage}"), (5, f"{clean} line one\nline one"), (6, None)]
    judged = judge_repetition(measure_repetition(
        spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in judged} == {
        1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False), 5: (False, True),
        6: (True, False)}


def test_no_rows(no_docs):
    assert measure_repetition(no_docs).count() == 0
