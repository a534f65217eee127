"""Generate two small synthetic surveys with a high rate of dirty data and edge cases."""

import random
from datetime import timedelta

from tests.support.tables import BASE_TIMESTAMP

NAN = float("nan")
DEPARTMENTS = ["75", "92", "77"]
COMMUNES = [
    f"{department}{number:03d}" for department in DEPARTMENTS for number in range(8)
]
TRIP_LABELS = [
    "A1_TC",
    "A2_Voiture conducteur",
    "A3_Voiture passger",
    "A4_2RM",
    "A6_Autres",
    "A7_Marche",
]
LEG_MODE_CODES = [
    "B11",
    "B12",
    "B14",
    "B21",
    "B21",
    "B22",
    "B31",
    "B40",
    "B40",
    "B512",
    "B521",
    "B611",
    "B611",
]
# Deliberately malformed codes and free-text remarks.
EDGE_CASE_LEG_MODE_CODES = [
    None,
    "",
    "b21",
    " B11 ",
    "B999",
    'B21,"a";\r\nb\rc\n\\"🚲 ',
    ",B11",
    "B616,\\",
]
POOLED_RESPONDENT_ID = 999


class RandomDataGenerator(random.Random):
    def mostly(
        self, default: object, *alternatives: object, chance: float = 0.03
    ) -> object:
        return self.choice(alternatives) if self.random() < chance else default

    def weight(self) -> float | None:
        return self.mostly(self.randrange(4, 800) / 4, None, NAN, 0.0, chance=0.1)

    def distance(self) -> float | None:
        return self.mostly(
            self.choice([0.5, 1.0, 2.25, 5.0, 12.5, 20.0]),
            None,
            NAN,
            0.0,
            -1.0,
            900.0,
            chance=0.15,
        )

    def filed(self, rows: list[dict]) -> list[dict]:
        """Duplicate and reorder some rows, assign `src_row` with gaps of varying size, and shuffle the result."""
        rows = rows + [dict(row) for row in self.sample(rows, len(rows) // 15)]
        for _ in range(len(rows) // 20):
            rows.append(rows.pop(self.randrange(len(rows))))
        position = -(2**41)
        for row in rows:
            position += self.mostly(1, 70_000, 2**40)
            row["src_row"] = position
        return self.sample(rows, len(rows))


def _generate_trip_2018(rng: RandomDataGenerator, ident: int, np: int, nd: int) -> dict:
    error_rate = 0.0 if ident == POOLED_RESPONDENT_ID else 0.02
    home_department = DEPARTMENTS[ident % 3]
    departure = rng.choice(
        [-15.0, 420.0, 540.0, 960.0, 1140.0, 2880.0, rng.randrange(240, 1600, 5) + 0.5]
    )
    return {
        "ident": ident,
        "np": np,
        "nd": nd,
        "resdep": rng.mostly(
            rng.choice([home_department, f"{home_department}113"]),
            None,
            "",
            " 75",
            "971",
            chance=error_rate,
        ),
        "interne_idf": rng.choice([1, 2, None]),
        "poids": rng.weight(),
        "ordep": rng.mostly(
            rng.choice([home_department, f"{home_department}.0"]),
            None,
            "",
            "60",
            "#VALUE",
            chance=error_rate,
        ),
        "destdep": rng.mostly(
            rng.mostly(home_department, *DEPARTMENTS, chance=0.3),
            None,
            "75 ",
            chance=error_rate,
        ),
        "orhor": rng.mostly(departure, None, NAN, chance=error_rate),
        "desthor": rng.mostly(
            departure + rng.choice([-10, 0, 5, 15, 45, 200]),
            None,
            NAN,
            chance=error_rate,
        ),
        "dportee": rng.distance(),
        "modp_h7": rng.mostly(
            rng.choice(TRIP_LABELS), None, "", "a1_tc", "A5_Ve\u0301lo", chance=0.08
        ),
    }


def _generate_survey_2018(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    diaries = [
        (ident, np, range(1, rng.randint(2, 6)))
        for ident in range(1, 70)
        for np in range(1, rng.randint(2, 4))
    ]
    trips, legs = [], []
    for ident, np, trip_numbers in [
        *diaries,
        (POOLED_RESPONDENT_ID, 1, [*range(1, 150), *[7] * 40]),
    ]:
        for nd in trip_numbers:
            entered_at = BASE_TIMESTAMP + timedelta(
                hours=ident * 7,
                minutes=30 * rng.randrange(min(len(trip_numbers), 40) * 2),
            )
            trip = _generate_trip_2018(rng, ident, np, nd) | {
                "entered_at": entered_at + timedelta(microseconds=rng.randrange(2))
            }
            trips.append(
                trip | rng.mostly({}, {"ident": None}, {"np": None}, {"nd": None})
            )
            for nt in rng.sample(range(1, 8), rng.randrange(7)):
                delay = rng.mostly(
                    5, -7200, -3600.000001, -3600, 3600, 3600.000001, 90_000, chance=0.3
                )
                leg = {name: trip[name] for name in ("ident", "np", "nd")} | {
                    "nt": nt,
                    "moyen": rng.mostly(
                        rng.choice(LEG_MODE_CODES),
                        *EDGE_CASE_LEG_MODE_CODES,
                        chance=0.08,
                    ),
                    "entered_at": trip["entered_at"] + timedelta(seconds=delay),
                }
                legs.append(
                    leg
                    | rng.mostly(
                        {},
                        {"ident": None},
                        {"nd": None},
                        {"nt": None},
                        {"np": 9},
                        {"nd": 400},
                    )
                )
    # The only bicycle trip gets filtered out, leaving a mode with no published trips.
    trips.append(
        trips[0] | {"ident": 500, "np": 1, "nd": 1, "modp_h7": "A5_Vélo", "orhor": None}
    )

    changes = []
    for change_id in range(1, 160):
        ident, np = rng.mostly(
            rng.choice(diaries[:25])[:2],
            (POOLED_RESPONDENT_ID, 1),
            (700, 1),
            chance=0.2,
        )
        change = _generate_trip_2018(rng, ident, np, rng.randint(1, 4)) | {
            "change_id": change_id,
            "changed_at": BASE_TIMESTAMP
            + timedelta(days=rng.choice([3, 31, 40, 151]), seconds=-rng.randrange(2)),
            "change_kind": rng.mostly(
                rng.choice(["upsert", "upsert", "delete"]), None, "DELETE", chance=0.1
            ),
        }
        change |= rng.mostly({}, {"nd": None}, {"destdep": "60"}, chance=0.15)
        changes += [change] * rng.mostly(1, 2, chance=0.1)
    return {
        "raw18_trips": rng.filed(trips),
        "raw18_legs": rng.filed(legs),
        "trip_corrections": changes,
    }


def _generate_diary_2010(
    rng: RandomDataGenerator, nquest: int, np: int, n_trips: int
) -> list[dict]:
    error_rate = 0.0 if nquest == POOLED_RESPONDENT_ID else 0.02
    trips = []
    arrival = rng.choice([0, 420, 420, 430, 1300])
    wraps_at_midnight = rng.random() < 0.5 or nquest == POOLED_RESPONDENT_ID
    for nd in range(1, n_trips + 1):
        departure = arrival + rng.mostly(
            rng.choice([0, 5, 10, 11, 60]), -15, -60, 400, 720, chance=0.25
        )
        arrival = departure + rng.choice([0, 5, 10, 10, 30, 60])
        times = rng.mostly([departure, arrival], [arrival, departure], chance=0.1)
        (orh, orm), (desth, destm) = (
            divmod(minutes % 1440 if wraps_at_midnight else minutes, 60)
            for minutes in times
        )
        origin = rng.mostly(COMMUNES[nquest % 22], *COMMUNES[:22], chance=0.5)
        destination = rng.choice(COMMUNES[:23])
        trips.append(
            {
                "nquest": nquest,
                "np": rng.mostly(np, None, 12),
                "nd": rng.mostly(nd, None),
                "ordep": rng.mostly(origin[:2], None, "75.0", chance=error_rate),
                "destdep": rng.mostly(destination[:2], "", "60", chance=error_rate),
                "orcomm": rng.mostly(origin, None, "99999"),
                "destcomm": rng.mostly(destination, None, "60001"),
                "orh": rng.mostly(orh, None, chance=error_rate),
                "orm": orm,
                "desth": desth,
                "destm": rng.mostly(destm, None, chance=error_rate / 2),
                "dportee": rng.distance(),
                "modp_h7": rng.choice([1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 9, None]),
                "ormot_h9": rng.choice([1, 1, 1, 2, 8, None]),
                "destmot_h9": rng.choice([1, 1, 1, *range(11), None]),
                "ormot": rng.mostly(rng.randrange(66), None, 98),
                "destmot": rng.mostly(rng.randrange(66), None, 98),
            }
        )
    return trips


def _generate_survey_2010(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    households, persons, trips = [], [], []
    for nquest in [*range(1, 90), POOLED_RESPONDENT_ID]:
        error_rate = 0.0 if nquest in (1, POOLED_RESPONDENT_ID) else 0.05
        home_department = DEPARTMENTS[nquest % 3]
        household_size = rng.randint(1, 4)
        household = {
            "nquest": nquest,
            "resdep": rng.mostly(home_department, None, "60", chance=0.1),
            "poidsm": rng.weight(),
            "nb_velo": rng.randrange(3),
            "nb_vd": rng.randrange(3),
            "nb_2rm": rng.randrange(2),
            "revenu": rng.mostly(rng.randrange(14), None),
            "mnp": rng.mostly(household_size, 0, 7),
            "household_income": rng.choice(
                [None, NAN, -350.0, 0.0, 800.0, 1200.0, 1440.0, 3600.0, 5250.0, 5e6]
            ),
        }
        household |= rng.mostly(
            {},
            {"nquest": None},
            {"mnp": None},
            {"nb_vd": None},
            {"nquest": -nquest},
            chance=error_rate,
        )
        households += [dict(household) for _ in range(30 if nquest == 1 else 1)]
        for np in range(1, household_size + 1):
            answer_columns = ("sexe", "permvp", "perm2rm", "abontc", "nbdepl", "cs8")
            persons.append(
                {
                    "nquest": nquest,
                    "np": np,
                    "resdep": rng.mostly(
                        home_department, None, "60", chance=error_rate
                    ),
                    "poidsp": rng.weight(),
                    "age": rng.mostly(
                        rng.choice([3, 13, 14, 17, 18, 34, 35, 64, 65]),
                        None,
                        chance=error_rate,
                    ),
                    "occp": rng.choice([*range(1, 8), None]),
                    **{
                        name: rng.choice([1, 1, 2, 2, 3, None])
                        for name in answer_columns
                    },
                }
            )
            trips += _generate_diary_2010(
                rng,
                nquest,
                np,
                300 if (nquest, np) == (POOLED_RESPONDENT_ID, 1) else rng.randrange(7),
            )
    tables = {
        "raw10_households": households,
        "raw10_persons": persons,
        "raw10_trips": trips,
    }
    return {name: rng.filed(rows) for name, rows in tables.items()}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all raw tables, skewed so that one pooled respondent has about a third of each year's trips."""
    rng = RandomDataGenerator(seed)
    region_by_commune = dict.fromkeys(COMMUNES, 11) | {"60001": 32, "2A004": 94}
    zones = [
        {
            "code_iris": f"{commune}010{number}",
            "depcom": commune,
            "dep": commune[:2],
            "reg": region,
        }
        for commune, region in region_by_commune.items()
        for number in range(rng.randint(1, 3))
    ]
    file_names = [
        "survey_2018.xlsx",
        "Menages_semaine.csv",
        "Personnes_semaine.csv",
        "Deplacements_semaine.csv",
        "notes.txt",
    ]
    files = [
        {
            "file_path": f"lot_{delivery_number}/{name}",
            "delivery": f"lot_{delivery_number}",
            "file_name": name,
            "file_bytes": bytes(rng.randrange(6)),
        }
        for delivery_number in range(12)
        for name in rng.sample(file_names, rng.randint(1, 5))
    ]
    return {
        **_generate_survey_2018(rng),
        **_generate_survey_2010(rng),
        "raw_zones": zones,
        "survey_files": files,
    }
