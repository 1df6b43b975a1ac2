import pyarrow as pa
import pytest

from basketloom.llm.slots import FIXED, PLACEHOLDERS, Terms, Tokens


def readings(*texts):
    tokens = Tokens.of(pa.array(texts, pa.string()))
    terms = Terms.of(tokens, tokens.letters()[tokens.coded.codes])
    words = tokens.values.take(tokens.coded.codes[terms.bounds[:-1]]).to_pylist()
    normalized = [
        w if kind == FIXED else PLACEHOLDERS[kind]
        for w, kind in zip(words, terms.kinds)
    ]
    return [
        " ".join(normalized[start:end])
        for start, end in zip(terms.offsets, terms.offsets[1:])
    ]


@pytest.mark.parametrize(
    ("text", "template"),
    [
        ("Mr. Lee met Ana de la Cruz", "<name> met <name>"),
        ("J. R. O'Brien met Jean-Luc McDonald", "<name> met <name>"),
        ("ask Tom, Ann or Bo. Eve knows", "ask <name> <name> or <name> <name> knows"),
        ("She gave him hers", "<pronoun> gave <pronoun> <pronoun>"),
        ("The van is in NATO hands", "the van is in nato hands"),
        (
            "two hundred and forty-one or 3 1/2 or 2 million",
            "<number> or <number> or <number>",
        ),
        ("one hundred and twenty five thousand", "<number> and <number>"),
        ("1 000 000 or 100 200", "<number> or <number> <number>"),
        ("2 3 five seven", "<number> <number> <number> <number>"),
        ("5 km/h, 3 miles per hour", "<number> <unit> <number> <unit>"),
        ("9 square feet at 20°C", "<number> <unit> at <number> <unit>"),
        (
            "pay $5 or 6 € 7 times",
            "pay <number> <unit> or <number> <unit> <number> times",
        ),
        ("Will and Al will go", "<name> and <name> will go"),
        ("Miles ran 5 Miles with Ms. Watts", "<name> ran <number> <unit> with <name>"),
        ("Tom's or James' or Li Wei’s dog", "<name> or <name> or <name> dog"),
        (
            "the 3rd, the twenty-first, the second",
            "the <number> the <number> the <number>",
        ),
        ("every second for one second", "every <unit> for <number> <unit>"),
        ("half or two thirds or a quarter", "<number> or <number> or <number>"),
        (
            "two and a half or two point five or a hundred",
            "<number> or <number> or <number>",
        ),
        ("negative forty two is a negative point", "<number> is a negative point"),
        (
            "$5k or Rs. 40 or ₹7",
            "<number> <unit> or <number> <unit> or <number> <unit>",
        ),
        ("$9 per hour", "<number> <unit> per <unit>"),
        ("9 dollars per hour", "<number> <unit> per <unit>"),
        ("20 per cent of 3 MB/s", "<number> <unit> of <number> <unit>"),
        ("at 3 am I am a bit late", "at <number> <unit> i am a bit late"),
    ],
)
def test_slots_are_replaced_with_placeholders(text, template):
    assert readings(text) == [template]


def test_slots_do_not_cross_text_boundaries():
    texts = ["Dr.", "Ann", None, "twenty", "five $", "", "7", "?"]
    expected = [
        "<name>",
        "<name>",
        "",
        "<number>",
        "<number> <unit>",
        "",
        "<number>",
        "",
    ]
    assert readings(*texts) == expected
    assert readings() == []
    assert readings("5", "Miles", "each", "second") == [
        "<number>",
        "<name>",
        "each",
        "<number>",
    ]


def test_singular_and_plural_forms_share_a_stem():
    def get_stems(text):
        tokens = Tokens.of(pa.array([text]))
        return tokens.stems().take(tokens.coded.codes).to_pylist()

    singular_stems = get_stems("a box is apple was berry has pie does toy")
    assert singular_stems == get_stems(
        "an boxes are apples were berries have pies do toys"
    )
    assert len(set(singular_stems)) == len(singular_stems)
