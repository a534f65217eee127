"""Survey codebooks that map questionnaire codes to categories."""

# The only region sampled by both surveys.
SURVEYED_REGION = 11

# Main trip mode in 2018. Labels must match the field software's spelling exactly, including the typo.
TRIP_MODES_2018 = {
    "A1_TC": "pt",
    "A2_Voiture conducteur": "car",
    "A3_Voiture passger": "car_passenger",
    "A4_2RM": "2RM",
    "A5_Vélo": "bike",
    "A6_Autres": "other",
    "A7_Marche": "walk",
}

# Main trip mode in 2010: the same seven classes, numbered from 1.
TRIP_MODES_2010 = dict(enumerate(TRIP_MODES_2018.values(), start=1))

# The five-class scheme maps motorcycles to car, and other modes such as taxis to public transport.
MERGED_MODES = {"2RM": "car", "other": "pt"}

# Transport mode codes for 2018 legs. "outside" is long-distance transport: planes, coaches, intercity rail.
LEG_CODES = {
    "pt": ("B11", "B12", "B13", "B14", "B15", "B525", "B526", "B527", "B528"),
    "car": ("B21",),
    "car_passenger": ("B22",),
    "2RM": ("B31", "B32"),
    "bike": ("B40",),
    "other": ("B51", "B511", "B512", "B513", "B52", "B523"),
    "outside": ("B521", "B522", "B524", "B529"),
    "walk": ("B61", "B611", "B614", "B615", "B616", "B62", "B621", "B622"),
}

# Origin and destination purposes for 2010 trips, in the nine-code scheme.
PURPOSE_CODES = {
    "home": (1,),
    "work": (2, 3),
    "education": (4,),
    "shop": (5,),
    "leisure": (8,),
    "other": (6, 7, 9),
}

# The same purposes in the detailed forty-code scheme.
DETAILED_PURPOSE_CODES = {
    "home": (1, 2, 3, 34, 35),
    "work": (11, 12, 13, 14),
    "education": (21, 22, 23, 24, 25, 26, 27),
    "shop": (31, 32, 33),
    "leisure": (15, 16, 17, 41, 42, 43, 44, 45, 46, 47),
    "other": (50, 51, 52, 53, 54, 55, 61, 62, 63, 64, 98),
}

# Response codes for the 2010 person and household questionnaires.
SEXES = {1: "male", 2: "female"}
WORKING_OCCUPATIONS = (1, 2)
STUDYING_OCCUPATIONS = (3, 4, 5)
INACTIVE_SOCIAL_CLASS = 8
UNANSWERED_INCOME_BANDS = (11, 12)

# Inclusive upper bounds of the buckets for monthly income per consumption unit.
INCOME_BOUNDS = (800, 1200, 1600, 2000, 2400, 3000, 3500, 4500, 5500, 1_000_000)

MODES_7 = tuple(TRIP_MODES_2018.values())
MODES_5 = tuple(mode for mode in MODES_7 if mode not in MERGED_MODES)
INTERMODES_5 = (*MODES_5, "car_pt", "pt_car")
PURPOSES = tuple(PURPOSE_CODES)


def invert_codebook(codes_by_category: dict[str, tuple]) -> dict:
    """Invert a category-to-codes mapping into a code-to-category lookup."""
    return {
        code: category
        for category, codes in codes_by_category.items()
        for code in codes
    }
