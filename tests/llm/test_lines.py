from itertools import product

from crustline.llm import lines
from tests.llm.data import documents, odd_texts


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def one_edit(a: list[str], b: list[str]) -> bool:
    if min(len(a), len(b)) >= 10:
        return edit_distance(a, b) == 1
    short, other = " ".join(a), " ".join(b)
    digits = [[c for c in x if c.isdigit()] for x in (short, other)]
    alike = max(len(a), len(b)) < 10 and min(len(short), len(other)) >= 20 and digits[0] == digits[1]
    return alike and abs(len(short) - len(other)) < 2 and edit_distance(short, other) == 1


def test_one_edit_matches_edit_distance():
    texts = [list(t) for n in range(5) for t in product("ab", repeat=n)]
    for a, b in product(texts, texts):
        assert lines.within_one_edit(a, b) == (edit_distance(a, b) <= 1)


def test_repeated_lines_match_all_pairs(spark):
    # Made-up short lines: typing errors at every kind of place, other digits, and lines too short for an edit.
    notes = ["the silver bridge at noon", "the silver bridge at non", "thé silver bridge at noon", "he silver bridge at noon"]
    notes += ["the silver bridge at noon!", "room 12 of the silver bridge", "room 13 of the silver bridge", "rooms 12 of the silver bridge"]
    notes += ["a short line", "a short lime", "aaaaaaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaaaaaaaa", "one two three four five six seven eight nine"]
    notes += ["one two three four five six seven eight nin", "one two three four five six seven eight nine ten"]
    texts = [*odd_texts(), "\n".join(notes), *notes[::-1]]
    expected, seen = {}, []
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = line.split()
            if not words:
                continue
            same = [p for p, w in seen if w == words]
            near = [p for p, w in seen if one_edit(w, words)]
            if same or near:
                expected[doc, number] = (*min(same or near), 0 if same else 1)
            seen.append(((doc, number), words))
    found = lines.repeated_lines(documents(spark, texts)).collect()
    assert {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no, r.edits) for r in found} == expected
    assert len(found) == len(expected)
    assert {e for *_, e in expected.values()} == {0, 1}


def test_texts_without_repeated_lines(spark):
    table = documents(spark, ["one\ntwo", "two", "two\nthree\n", None, ""])
    left = {r.doc_id: (r.text, r.n_chars) for r in lines.without_lines(table, lines.repeated_lines(table)).collect()}
    assert left == {0: ("one\ntwo", 7), 2: ("three\n", 6), 3: (None, 0), 4: ("", 0)}


def test_many_lines_of_one_text(spark):
    table = documents(spark, ["\n".join(f"line {i // 2} of a long list" for i in range(40_000))])
    (left,) = lines.without_lines(table, lines.repeated_lines(table)).collect()
    assert left.text == "\n".join(f"line {i} of a long list" for i in range(20_000))


def test_empty_table(spark):
    table = documents(spark, [])
    assert lines.without_lines(table, lines.repeated_lines(table)).count() == 0
