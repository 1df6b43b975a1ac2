"""Synthetic word problem templates, filled with random names, numbers and units."""

import re

TEMPLATES = [
    "{N1} has {X1} apples and gives {X2} apples to {N2}. How many apples does {N1} have left?",
    "{N1} drives {X1} {U1} in the morning and {X2} {U1} at night. How far does {N1} drive in all?",
    "A ticket costs {P1} and a drink costs {P2}. How much does {N1} pay for both of them together?",
    "{N1} is {X1} and {N2} is {X2}. Who is older?",
    "{N1}, {N2} and {N3} share {X1} marbles evenly. How many marbles does {N3} get in the end?",
    "A train goes {X1} {S1} and a bus goes {X2} {S1}. By how much is the train the faster one?",
    "What is {X1} divided by {X2}, rounded to the nearest whole number?",
    "Yesterday {N1} cut {G1} rope of {X1} {U1} into {X2} pieces. How long are {G1} pieces in {U1}?",
    "{N1} has {X1} pears and buys {X2} more from {N2}. What is the number that {N1} owns now?",
    "If {N1} swims {X1} {U1} and then rests, how many laps of {X2} {U1} has {N1} finished?",
]
# Covers ordinals, possessives, rates, fractions, technical units and number agreement.
HARDER_TEMPLATES = [
    "{N1} came {O1} in the race and {N2} came {O2}. How many runners finished between them?",
    "{B1} garden covers {X1} {A1}, and {F1} of it is lawn. How much of {B1} garden is lawn?",
    "{N1} earns {P1} per {R1} and works for {X1} {R1}s. How much does {N1} earn?",
    "There {C1} on the shelf and {N1} adds {X1} more. How many are on the shelf now?",
    "A file of {X1} {D1} is copied in {X2} {T1}. How long does a file of {X3} {D1} take?",
    "{N1} pays {P1} for {H1} trip. What does {N1} pay for a trip that is twice as long?",
]
# Some names are also stop words or units, and some numbers use unusual formats.
NAMES = (
    "Tom, Mary Jane, Mr. Lee, Li Wei, Ann, Mrs. Park, Jean-Luc, Dr. Omar Aziz, O'Brien, McDonald,"
    " Ludwig van Dam, J. R. Smith, Zoë, Ana de la Cruz, Priya, Kofi Annor, Ms. Ito, Sven, Will"
).split(", ")
NUMBERS = (
    "12; twenty-five; seven; two hundred and six; 5; 3.5; 1,200; forty two; 2 million; 3 1/2; 48;"
    " one thousand two hundred; ninety; 360; eleven; sixty-one; 0.25; three dozen; 17; 1 000"
).split("; ")
PLACEHOLDER_VALUES = {
    "N": NAMES,
    "X": NUMBERS,
    "G": ["his", "her"] * 2,
    "U": ["km", "miles", "meters", "yards", "feet", "cm"],
    "S": ["mph", "km/h", "miles per hour", "meters per second"],
    "O": ["first", "second", "3rd", "twenty-first", "12th", "fifth"],
    "B": ["Tom's", "James'", "Mary Jane’s", "Miles'", "Will's", "Ms. Watts's"],
    "A": ["acres", "hectares", "square feet", "m²"],
    "F": ["half", "1/4", "two thirds", "a fifth", "three-quarters"],
    "T": ["hours", "mins", "seconds", "hrs"],
    "R": ["hour", "day", "week", "second"],
    "C": ["is 1 box", "are 5 boxes", "is one box", "are a dozen boxes"],
    "D": ["MB", "gigabytes", "kB", "bytes"],
    "H": ["a 5-hour", "an 8-hour", "an eleven-day", "a 90-minute"],
}
PRICE_FORMATS = ["${}", "{} euros", "£{}", "{} dollars"]


def ask(template, rng, choices=None, slip=0.0):
    """Fill a template by sampling from the first ``choices`` values of each placeholder type.

    ``slip`` is the probability of resampling each placeholder occurrence independently, which
    can make the values inconsistent.
    """
    candidates = {kind: values[:choices] for kind, values in PLACEHOLDER_VALUES.items()}
    price_format = rng.choice(PRICE_FORMATS)
    candidates["P"] = [
        price_format.format(amount) for amount in range(2, 2 + (choices or 50))
    ]
    sampled = {kind: rng.sample(values, 3) for kind, values in candidates.items()}

    def fill_placeholder(match):
        kind, number = match[1], int(match[2])
        return (
            rng.choice(candidates[kind])
            if rng.random() < slip
            else sampled[kind][number - 1]
        )

    return re.sub(r"\{(\w)(\d)\}", fill_placeholder, template)
