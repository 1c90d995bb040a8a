from logloom.llm import linededup


def plain(rows, least):
    """Texts after deleting every line of a run of ``least`` words that appeared before, by comparing all runs."""
    texts = {i: [line.strip() for line in text.split("\n")] for i, text in rows if text}
    weight = lambda lines: sum(max(1, len(line.split())) for line in lines)
    seen, deleted = set(), {i: set() for i in texts}
    for i in sorted(texts):
        lines = texts[i]
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if weight(run) >= least:
                    if run in seen:
                        deleted[i] |= set(range(start, end))
                    seen.add(run)
    return {i: "\n".join(line for n, line in enumerate(text.split("\n")) if n not in deleted[i]) if text else text for i, text in rows}


def test_equals_comparison_of_all_runs(spark, documents, rng):
    lines = ["a", "b b", "c c c", "", "d d d d d", "e", " e ", "f f f f f f f"]
    rows = [(i, "\n".join(rng.choices(lines + [f"only {i} {n}" for n in range(4)], k=rng.randrange(1, 14)))) for i in range(150)]
    rows += [(200, rows[3][1]), (201, None), (202, "")]
    result = linededup.without_repeated_lines(documents(rows), min_words=7)
    assert {r.doc_id: r.text for r in result.collect()} == plain(rows, 7)


def test_long_passages_go_and_short_lines_stay(spark, documents):
    passage = "\n".join(f"sentence {i} of a passage that several texts share" for i in range(8))
    rows = [(1, f"one\n{passage}\nend"), (2, f"two\n{passage}\nstop"), (4, "stop"), (3, passage), (3, passage), (None, passage)]
    docs = documents(rows)
    result = linededup.without_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_deleted"]
    found = sorted((r.doc_id or 0, r.text, r.n_deleted) for r in result.collect())
    assert found == [(0, passage, 0), (1, rows[0][1], 0), (2, "two\nstop", 8), (3, "", 8), (3, "", 8), (4, "stop", 0)]
    assert linededup.without_repeated_lines(docs.limit(0)).count() == 0
