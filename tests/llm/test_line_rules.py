import re

import pytest

from eventgate.llm import line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    covered = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


TEXTS = [
    None, "", "\n \n", "one", "a b c d e f g h i j", "a b c d e " * 4, "x y\nx y\n x y\nx  y\nx y", "é ü|<>\n#*$%& ñ\r\x0b\x0cq",
    "w " * 5000, "a b c d e f\na b c d e g\n\na b c d e f", "tail\n", "\nhead", "1 2 3 4 5 6 7 8 9 10 11 12\n1 2",
]


def test_measures(spark):
    docs = spark.createDataFrame([(k, t, "s", "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, source string, kept string")
    got = {r.doc_id: r for r in line_rules.judge(docs).collect()}
    for k, text in enumerate(TEXTS):
        want = measures(text)
        assert tuple(got[k][m] for m in line_rules.MEASURES) == want, text
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert (got[k].base_failed, got[k].kept) == (failed, not failed)
    assert line_rules.judge(docs.limit(0)).count() == 0


@pytest.fixture
def shared_lines(spark):
    name = lambda k: "".join(chr(97 + int(d)) for d in str(k))  # digits are evened out, so no digits here
    own = lambda k, n: " ".join(f"{name(k)}-{name(j)}" for j in range(n))
    rows = [(k, f"Menu {k + 10} home  about\n{own(k, 30)}\n{own(k + 1000, 5)}", "a") for k in range(40)]  # one boilerplate line each
    rows += [(100 + k, "menu 55 home about\nMENU 77 home about\nmenu  11 Home about\n" + f"q{k}", "a") for k in range(3)]  # little else
    rows += [(200 + k, own(1, 30) + "\nanother line of the copied text", "a") for k in range(60)]  # copies of one text
    rows += [(300, "menu 11 home about\n" + own(300, 6), "b"), (301, None, None), (None, own(5000, 12), None)]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, _lost int")


def test_frequent_lines(shared_lines):
    got = {r.doc_id: r for r in line_rules.judge(shared_lines).collect()}
    assert all(got[k].kept and got[k].lost_words == 4 for k in range(40))
    assert all(not got[100 + k].kept and not got[100 + k].base_failed for k in range(3))
    assert all(got[200 + k].kept and got[200 + k].lost_words == 0 for k in range(60))
    assert got[300].kept and got[300].lost_words == 0 and got[None].kept and not got[301].kept


def test_clean(shared_lines):
    out = line_rules.clean(shared_lines)
    assert out.schema == shared_lines.schema
    texts = {r.doc_id: r.text for r in out.collect()}
    assert set(texts) == {*range(40), *range(200, 260), 300, None}
    assert texts[7].startswith("h-a h-b") and "Menu" not in texts[7] and texts[7].count("\n") == 1
    assert texts[300].startswith("menu 11")


def test_pages_with_much_boilerplate_are_counted_each(spark):
    letters = lambda k: "".join(chr(97 + int(d)) for d in str(k))
    for site in range(8):
        menu = "\n".join(f"menu {letters(site)} entry {letters(k)} of all pages" for k in range(12))
        pages = [(k, f"{menu}\nonly {letters(k)} here", "a") for k in range(100)]
        got = line_rules.judge(spark.createDataFrame(pages, "doc_id long, text string, source string"), least_left=0.2).collect()
        assert all(r.lost_words == 12 * 7 and not r.kept for r in got)


def test_rows_without_an_id_are_judged_each(spark):
    letters = lambda k: "".join(chr(97 + int(d)) for d in str(k))
    own = lambda k: " ".join(f"{letters(k)}-{letters(j)}" for j in range(30))
    rows = [(None, f"the menu of all pages\n{own(k)}", "a") for k in range(40)] + [(None, "the menu of all pages\n" + own(99), "b")]
    kept = line_rules.clean(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.text for r in kept) == sorted([own(k) for k in range(40)] + [rows[-1][1]])
