"""Plain-Python versions of the text measures, and rows with odd values. All texts are made up for the tests."""

import re

BLANK_WORDS = re.compile("[^\x20\x09-\x0D]+")
PLAIN_WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sentence(seed, n):
    words = " ".join(f"w{(seed * 7919 + k * k * 31 + k) % 997}" for k in range(n))
    return words.translate(str.maketrans("0123456789", "abcdefghij"))


ODD_TEXTS = [
    None, "", " \n\t ", "one", "Two  words", "two words\x0b", "a\nb\na\na", "x" * 30_000, "é È ü\r\n&#$",
    sentence(1, 80), sentence(1, 80), sentence(1, 79) + " END", sentence(2, 6000), "z z z z z z z z z z z z " * 20,
]


def documents(spark, texts=ODD_TEXTS):
    """Documents with a null source, columns named like the operators' own, and one row repeated."""
    rows = [(k, text, None if k % 4 == 0 else f"s{k % 3}", "size", k) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], "doc_id bigint, text string, source string, size string, id int")
