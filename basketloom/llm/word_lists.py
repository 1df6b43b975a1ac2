"""Short word lists in English, German, French and Spanish. All entries are lowercase."""


def _words(*lines: str) -> frozenset[str]:
    return frozenset(" ".join(lines).split())


# Articles, pronouns, prepositions, conjunctions, auxiliaries and question words.
STOP_WORDS = _words(
    "a about after all an and are as at be been but by can do does each for from had has have he",
    "her his how i if in into is it its no not of on or our she so than that the their then there",
    "they this to was we were what when where which who why will with would you your",
    "als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit",
    "nach nicht sich sie sind und von war wie wir wird zu",
    "à au avec ce dans de du elle en est et il je la le les mais ne nous par pas pour que qui se",
    "sont sur un une vous",
    "al como con del el las lo los más para pero por su sus una y",
)

# Second-person pronouns and their variants.
SECOND_PERSON = _words(
    "you your yours yourself yourselves you're you've you'll u ur",
    "du dich dir dein deine euch",
    "tu te toi ton tes vous votre",
    "tú ti tus usted ustedes vosotros",
)

# Common insults and derogatory terms. A fitted model learns additional terms from its labels.
INSULTS = _words(
    "bastard clown creep disgusting dumb fool freak garbage hate idiot idiots imbecile jerk liar",
    "loser losers moron morons pathetic scum stupid trash ugly useless vile worthless",
    "abschaum blöd depp dumm dummkopf trottel versager",
    "abruti connard crétin débile imbécile minable ordure",
    "basura estúpido idiota imbécil inútil tonto",
)

# Words used in spelled-out numbers.
SMALL_NUMBERS = _words(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen",
    "sixteen seventeen eighteen nineteen",
)
TENS = _words("twenty thirty forty fifty sixty seventy eighty ninety")
MULTIPLIERS = _words("dozen hundred thousand million billion trillion")
ORDINALS = _words(
    "first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth thirteenth",
    "fourteenth fifteenth sixteenth seventeenth eighteenth nineteenth twentieth thirtieth fortieth",
    "fiftieth sixtieth seventieth eightieth ninetieth hundredth thousandth",
)
FRACTIONS = _words(
    "half halves thirds quarter quarters fourths fifths sixths sevenths eighths ninths tenths"
)
# Ordinal and magnitude suffixes, as in "3rd" and "5k".
NUMBER_SUFFIXES = _words("st nd rd th k bn")

# Maps words that change to agree with a number to their canonical form.
AGREEMENT_FORMS = {"an": "a", "are": "is", "were": "was", "have": "has", "do": "does"}

# Pronouns that can change when the person in a question is substituted.
GENDERED_PRONOUNS = _words("he she him her his hers himself herself")

# Abbreviated honorifics and surname particles.
TITLES = _words("mr mrs ms dr prof st mme mlle sr sra")
NAME_PARTICLES = _words("al bin da de del der di la van von")
# Given names that are also stop words.
AMBIGUOUS_NAMES = _words("al elle una will")

# Currency words follow an amount; symbols and codes may also precede it.
CURRENCY_WORDS = _words(
    "cent cents dollar dollars euro euros pence peso pesos rupee rupees francs rubles yen yuan"
)
CURRENCY_SIGNS = _words("$ € £ ¥ ₹ ₽ ₩ ¢ usd eur gbp jpy inr chf rs")

# Units of length, mass, volume, time, speed, temperature, proportion and currency.
UNITS = CURRENCY_WORDS | _words(
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres",
    "inch inches foot feet ft yard yards mile miles",
    "mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons",
    "ml l liter liters litre litres cup cups gallon gallons",
    "second seconds minute minutes min hour hours h day days week weeks month months year years",
    "mph kph ° °c °f degree degrees celsius fahrenheit % percent",
)
# Additional units. Many are also ordinary words, so they only match as part of a measurement.
MEASURE_WORDS = _words(
    "nm mi yd millimeter millimeters millimetres centimeter centimeters centimetres",
    "cm² m² km² ft² acre acres ha hectare hectares",
    "milligram milligrams kgs kilo kilos tonne tonnes",
    "cm³ m³ milliliters millilitres pint pints quart quarts gal",
    "tsp teaspoon teaspoons tbsp tablespoon tablespoons",
    "ms sec secs mins hr hrs yr yrs decade decades century centuries am pm knots kelvin",
    "w kw mw watt watts kwh v volt volts amps ohm ohms hz khz mhz ghz",
    "j kj joule joules kcal calorie calories newton newtons pa kpa psi",
    "bit bits byte bytes kb mb gb tb megabytes gigabytes",
)
UNIT_POWERS = _words("square cubic sq")
