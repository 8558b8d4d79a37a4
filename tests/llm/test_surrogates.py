import re

from pyspark.sql import functions as F

from rankflow.llm import surrogates as S

# Made up for the test: no person, number or key here is real.
MAIL, PHONE, CARD, SECRET = "Jo.Doe@mail1.example.com", "+1 (499) 555-6503", "4111 1111 1111 1111", "9742a250" * 5


def replaced(spark, rows, key="k"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id LONG, text STRING, key STRING")
    out = S.without_personal_data(docs, key)
    assert out.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_types_formats_and_coreference(spark):
    rows = [
        (1, f"Write {MAIL} or {MAIL.lower()}, call {PHONE}."), (2, f"+1 499 555 6503! {CARD}; {CARD.replace(' ', '')} from 64.147.79.24"),
        (3, f'token = "{SECRET}" {SECRET.upper()}!!'), (4, "Mr. John Smith met Mrs Smith and Господин Иван Петров"),
    ]
    texts = dict(replaced(spark, rows))
    for value in (MAIL, MAIL.lower(), PHONE, CARD, CARD.replace(" ", ""), SECRET, SECRET.upper(), "64.147.79.24", "John", "Smith", "Петров"):
        assert not any(value in t for t in texts.values())
    first, second, phone = re.fullmatch(r"Write (\S+@\S+) or (\S+@\S+), call (\+\d \(\d{3}\) \d{3}-\d{4})\.", texts[1]).groups()
    assert first == second
    other, card, same_card = re.fullmatch(r"(\+\d \d{3} \d{3} \d{4})! (\d{4} \d{4} \d{4} \d{4}); (\d{16}) from [\d.]+", texts[2]).groups()
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", other) and card.replace(" ", "") == same_card
    assert re.fullmatch(r'token = "[0-9a-f]{40}" [0-9A-F]{40}!!', texts[3])
    man, surname, again = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs (\w+) and Господин [А-Я][а-я]+ [А-Я][а-я]+", texts[4]).groups()
    assert man in S.GIVEN["man-latin"] and surname == again


def test_later_mentions_of_a_name(spark):
    # Made up for the test, as are all names below.
    rows = [
        (1, "Mr John Smith came. Smith said he left. John Smith agreed, and SMITH's dog too. The Blacksmith stayed."), (2, "Smith and John are no names here."),
        (3, "Laura Q. O'Brien wrote; Mrs O'Brien, or Laura, signed."), (4, "Mr J. McDonald; Mr MCDONALD"), (5, "Анна Петрова пришла. Петрова ушла."),
    ]
    got = dict(replaced(spark, rows))
    given, surname = re.match(r"Mr (\S+) (\w+) came", got[1]).groups()
    assert got[1] == f"Mr {given} {surname} came. {surname} said he left. {given} {surname} agreed, and {surname.upper()}'s dog too. The Blacksmith stayed."
    assert got[2] == rows[1][1]
    first, last = re.match(r"(\S+) Q\. (\w+) wrote", got[3]).groups()
    assert got[3] == f"{first} Q. {last} wrote; Mrs {last}, or {first}, signed." and first.split("-")[0] in S.GIVEN["woman-latin"]
    other = re.match(r"Mr J\. (\w+);", got[4])[1]
    assert got[4] == f"Mr J. {other}; Mr {other.upper()}" and other != "McDonald"
    assert re.fullmatch(r"([А-Я]\w+) ([А-Я]\w+) пришла\. \2 ушла\.", got[5]) and "Петрова" not in got[5]


def test_people_with_one_surname_stay_distinct(spark):
    # Made up for the test.
    letters = "abcdefghij"
    people = ["Mr " + "".join(letters[int(d)] for d in f"{n:03}").capitalize() + " Smith" for n in range(1000)]
    got = [t for _, t in replaced(spark, list(enumerate(people)))]
    assert len(set(got)) == 1000 and len({t.split(" ")[-1] for t in got}) == 1
    assert not set(got) & set(people)


def test_accounts_addresses_and_long_secrets(spark):
    # Made up for the test.
    accounts = ["GB29 NWBK 6016 1331 9268 19", "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947"]
    others = ["2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1ff:fe23:4567:890a", "0123abcd" * 40]
    got = dict(replaced(spark, [(i, f"See {v} THERE") for i, v in enumerate(accounts + others)]))
    for i, v in enumerate(accounts):
        new = re.fullmatch("See (.+) THERE", got[i])[1]
        shape = lambda s: re.sub("[A-Z]", "A", re.sub("[0-9]", "9", s))
        assert new != v and new[:2] == v[:2] and shape(new) == shape(v)
    assert re.fullmatch("See 2001:db8(:[0-9a-f]{4}){6} THERE", got[4]) and re.fullmatch("See 2001:db8(:[0-9a-f]{4}){6} THERE", got[5])
    assert re.fullmatch("See [0-9a-f]{320} THERE", got[6]) and others[2] not in got[6]


def test_phone_numbers_of_many_countries(spark):
    # Made up for the test.
    phones = [
        "499-555-6503", "499.555.6503", "499 555 6503", "499 555-6503", "1-499-555-6503", "030 12345678", "030/12345678-15", "0171 1234567", "020 7946 0958",
        "06 12 34 56 78", "06.12.34.56.78", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "+49 (0)30 12345678", "+49 30 12345678", "8 499 555-65-03", "(499) 555-65-03",
    ]
    got = dict(replaced(spark, [(i, f"Call {p}, or {p}.") for i, p in enumerate(phones)]))
    for i, p in enumerate(phones):
        first, second = re.fullmatch(r"Call (.+), or (.+)\.", got[i]).groups()
        assert first == second and re.sub("[0-9]", "9", first) == re.sub("[0-9]", "9", p)
        assert sum(a != b for a, b in zip(first, p)) > 4, p


def test_dates_versions_and_figures_stay(spark):
    texts = [
        "2024-01-15 10:30:00", "15.01.2024", "01/02/2024", "01-02-2024", "2019-2020", "from 0930-1130", "version 10.0.19041", "v1.2.3", "1.499.555.6503.2", "3.14159",
        "1 000 000", "12 345 678", "1.234.567", "1,234,567.89", "12345678", "128 256 512 1024", "0.123 456 789", "pages 112-115, 120", "978-3-16-148410-0",
        "std::dec", "Face::bed", "12:34:56", "AB12 CDEF", "Anna", "Paul is",
    ]
    rows = [(i, f"on {t} there") for i, t in enumerate(texts)]
    assert replaced(spark, rows) == sorted(rows, key=str)


def test_clean_and_odd_texts_stay(spark):
    long_text = "plain words, version 2.0 of 1999 " * 5000
    rows = [(1, None), (2, ""), (3, "a@b and 12-34, v1.2.3.4.5"), (4, long_text), (None, "no id")]
    assert replaced(spark, rows) == sorted(rows, key=str)
    assert replaced(spark, []) == []


def test_repeated_rows_and_another_key(spark):
    rows = [(1, f"x {MAIL}"), (1, f"x {MAIL}"), (2, MAIL * 1)]
    one, two = replaced(spark, rows), replaced(spark, rows, "other")
    assert one[0] == one[1] and one[0][1] == "x " + one[2][1]
    assert one[2] != two[2]


def test_clashing_stand_ins_are_drawn_again(spark, monkeypatch):
    real = S._stand_in
    # Until the third draw every value gets the same stand-in, which is also a value that occurs.
    monkeypatch.setattr(S, "_stand_in", lambda key, digest, draw: F.when(draw < 2, F.lit("1111")).otherwise(real(key, digest, draw)))
    keys = spark.createDataFrame([(f"number:{n}",) for n in ("1111", *range(2000000, 2000050))], "key STRING")
    got = {r["key"]: r["stand_in"] for r in S.stand_ins(keys, "k").collect()}
    assert len(got) == len(set(got.values())) == 51
    assert not {f"number:{v}" for v in got.values()} & set(got)
