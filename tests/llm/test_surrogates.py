"""Personal data goes, its format and distinctness stay."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from marginlens.llm import surrogates

#: Personal data made up for these tests.
TEXT = 'Mr. Adam Smith (adam.smith@mail.test, +1 (323) 555-9830) paid with 4111111111111111 from 10.1.2.3; Mrs. Eva Smith wrote token = "0123456789abcdef0123456789abcdef".'


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_formats_stay_and_values_go(spark):
    rows = spark.createDataFrame([(1, TEXT), (2, f"again: {TEXT}"), (3, None), (4, ""), (5, "nothing here, 5 times.")], "doc_id long, text string")
    attempt = surrogates.settle(rows, "key")
    out = dict(rows.select("doc_id", surrogates.replace(F.col("text"), "key", attempt)).collect())
    assert out[2] == f"again: {out[1]}" and out[3] is None and out[4] == "" and out[5] == "nothing here, 5 times."
    for gone in ("Adam Smith", "Eva", "adam.smith", "555-9830", "4111111111111111", "10.1.2.3", "0123456789abcdef"):
        assert gone not in out[1]
    found = re.fullmatch(r'Mr\. [A-Z]\w+ [A-Z]\w+ \(\S+@example\.org, \+1 \(\d{3}\) \d{3}-\d{4}\) paid with (\d{16}) from (\d+\.){3}\d+; Mrs\. [A-Z]\w+ [A-Z]\w+ wrote token = "[0-9a-f]{32}"\.', out[1])
    assert found and luhn(found[1])


def test_people_keep_one_surrogate_in_every_mention(spark):
    # Made-up people.
    texts = ["Mr. John Smith met Mr John Smith. Mr. Smith left; John Smith's car and Smith stayed.", "Mr. Smith and Mr. Bob Jones", "Smithson, John"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    attempt = surrogates.settle(rows, "key")
    out = dict(rows.select("doc_id", surrogates.replace(F.col("text"), "key", attempt)).collect())
    found = re.fullmatch(r"Mr\. (\w+) (\w+) met Mr \1 \2\. Mr\. \2 left; \1 \2's car and \2 stayed\.", out[0])
    assert found and found[1] != "John" and found[2] != "Smith"
    assert out[1].startswith(f"Mr. {found[2]} and Mr. ") and "Jones" not in out[1] and out[2] == texts[2]


def test_common_spellings_of_numbers_are_found(spark):
    # Made-up numbers.
    texts = ["NL91 ABNA 0417 1643 00", "GB29NWBK60161331926819", "NO93 8601 1117 947", "555 123 4567", "1.2.3.4", "01.2.3.4"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    attempt = surrogates.settle(rows, "key")
    for text, kind, made in rows.select("text", surrogates.kind_of(F.col("text")), surrogates.replace(F.col("text"), "key", attempt)).collect():
        assert made != text and kind == ("ip" if "." in text else "phone" if text[0] == "5" else "iban")
        assert kind == "ip" or re.sub("[0-9]", "0", made) == re.sub("[0-9]", "0", text)


def test_digit_strings_are_permuted(spark):
    for digits in (2, 3):
        every = spark.range(10**digits).select(F.lpad(F.col("id").cast("string"), digits, "0").alias("d"))
        assert every.select(surrogates.permute_digits(F.col("d"), "key", "x").alias("p")).distinct().count() == 10**digits


def test_names_in_all_their_forms_are_replaced(spark):
    # Made-up people.
    people = {
        "Mr. John Paul Smith": r"Mr\. \w+ \w+ \w+",
        "Mr. J. Smith": r"Mr\. [A-Z]\. \w+",
        "Mr. J.R. Smith": r"Mr\. [A-Z]\.[A-Z]\. \w+",
        "Mr. O'Brien": r"Mr\. \w+",
        "Dr. Anna Lee": r"Dr\. \w+ \w+",
        "Frau Dr. Weber-Klein": r"Frau Dr\. \w+",
        "Herr Karl von der Heide": r"Herr \w+ von der \w+",
        "доктор Анна Белова": r"доктор [А-я]+ [А-я]+",
    }
    rows = spark.createDataFrame([(name, f"then {name} left, 5 times") for name in people], "name string, text string")
    attempt = surrogates.settle(rows, "key")
    made = dict(rows.select("name", surrogates.replace(F.col("text"), "key", attempt)).collect())
    for name, form in people.items():
        assert re.fullmatch(f"then {form} left, 5 times", made[name]), made[name]
        kept = {"Mr.", "Dr.", "Frau", "Herr", "von", "der", "доктор"}
        assert not (set(name.split()) - kept) & set(made[name].split()), made[name]
    female = surrogates.GIVEN_NAMES["latin", "female"]
    assert made["Dr. Anna Lee"].split()[2].startswith(female)


def test_national_numbers_and_long_addresses_are_replaced(spark):
    # Made-up numbers and addresses.
    phones = ["030 1234567", "0171-2345678", "(030) 1234567", "030/1234567", "01 23 45 67 89", "020 7946 0958"]
    addresses = ["2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1ff:fe23:4567:890a", "2a02:8108::"]
    plain = ["05/2023", "01-05-2023", "at 12:30:45", "std::add 1", "a::b", "0.5 1234"]
    rows = spark.createDataFrame([(text,) for text in (*phones, *addresses, *plain)], "text string")
    attempt = surrogates.settle(rows, "key")
    made = dict(rows.select("text", surrogates.replace(F.concat(F.lit("x "), "text", F.lit(", y")), "key", attempt)).collect())
    for text in phones:
        assert made[text] != f"x {text}, y" and re.sub("[0-9]", "0", made[text]) == re.sub("[0-9]", "0", f"x {text}, y")
    for text in addresses:
        assert re.fullmatch("x 2001:db8(:[0-9a-f]{4}){6}, y", made[text]), made[text]
    assert all(made[text] == f"x {text}, y" for text in plain)


def test_no_rows_and_repeated_rows(spark, nothing):
    assert surrogates.settle(nothing, "key") == 0
    rows = spark.createDataFrame([(TEXT,)] * 3, "text string")
    assert rows.select(surrogates.replace(F.col("text"), "key")).distinct().count() == 1
