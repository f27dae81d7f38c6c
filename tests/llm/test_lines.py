import random

from revlens.llm import lines
from tests.llm.samples import documents, empty, odd_texts, sentence

P, Q = (sentence(k, 60) for k in (1, 2))
SHORT = [sentence(k, 20) for k in range(10, 14)]


def left(spark, texts):
    return {r.document.doc_id: r.text for r in lines.delete_repeats(documents(spark, texts)).collect() if r.document.doc_id is not None}


def test_later_copies_of_a_passage_go(spark):
    own = sentence(5, 30)
    got = left(spark, [f"{own}\n{P}\nend", f"start\n{P}\n\nafter", f"{Q}\n{P}", f"{Q}\nlast"])
    assert got == {0: f"{own}\n{P}\nend", 1: "start\n\nafter", 2: Q, 3: "last"}


def test_the_first_of_overlapping_repeats_stays_whole(spark):
    a = SHORT[0]
    assert left(spark, ["\n".join([a] * 4), "\n".join([a] * 3), f"{a}\n{a}\nend"]) == {0: "\n".join([a] * 3), 1: "", 2: f"{a}\n{a}\nend"}


def plain_deletions(texts, least):
    """Line numbers to delete per text, by listing all windows."""
    places, found = {}, []
    for i, text in enumerate(texts):
        rows = [(k, line) for k, line in enumerate(text.split("\n")) if line.split()]
        for step in (1, -1):
            ordered = rows[::step]
            for start in range(len(ordered)):
                taken, size = [], 0
                while size < least and start + len(taken) < len(ordered):
                    taken.append(ordered[start + len(taken)])
                    size += len(taken[-1][1].split())
                if size >= least:
                    at = sorted(k for k, _ in taken)
                    content = (step, tuple(line for _, line in sorted(taken)))
                    found.append((content, i, at[0], at[-1]))
                    places[content] = min(places.get(content, (i, at[0], at[-1])), (i, at[0], at[-1]))
    deleted = [set() for _ in texts]
    for content, i, first, last in found:
        doc, start, end = places[content]
        if (i, first) != (doc, start):
            deleted[i] |= set(range(max(first, end + 1) if i == doc else first, last + 1))
    return deleted


def test_random_lines_equal_brute_force(spark):
    rng = random.Random(8)
    pool = [sentence(k, rng.randint(4, 30)) for k in range(100, 109)] + [""]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14))) for _ in range(60)]
    # Repeated texts are one document only if their ids agree too.
    want = {i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone) for i, (t, gone) in enumerate(zip(texts, plain_deletions(texts, 50)))}
    assert left(spark, texts) == want


def test_runs_of_short_lines_count_together(spark):
    a, b, c, d = SHORT
    texts = ["\n".join([a, b, c, d]), "\n".join(["x", a, b, "y"]), "\n".join(["x2", b, c, d, "y2"]), f"{a}\nz"]
    assert left(spark, texts) == {0: texts[0], 1: texts[1], 2: "x2\ny2", 3: texts[3]}


def test_a_match_is_followed_past_the_first_window_on_both_sides(spark):
    tail, head = sentence(20, 5), sentence(21, 4)
    run = "\n".join([head, P, tail])
    assert left(spark, [f"a\n{run}\nb", f"c\n{run}\nd"])[1] == "c\nd"


def test_wide_gaps_do_not_count_as_words(spark):
    heading = "name" + " " * 60 + "value\t\t\tunit"
    texts = [f"{heading}\nfirst", f"{heading}\nsecond"]
    assert left(spark, texts) == dict(enumerate(texts))


def test_odd_rows_keep_their_columns(spark):
    docs = documents(spark, odd_texts())
    got = lines.keep_first_passages(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    by_id = {r.doc_id: r for r in got.collect() if r.doc_id is not None}
    assert by_id[32].text is None and by_id[30].text == "" and by_id[30].n_chars == 0
    assert lines.keep_first_passages(empty(spark)).count() == 0
