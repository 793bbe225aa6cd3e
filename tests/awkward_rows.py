"""Small source tables dense with edge cases: nulls, ties, duplicates, boundary values and hot keys.

All values, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests.support import at

TEXTS = [
    "",
    "NA",
    " padded ",
    'a "quoted", text; here',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "é",
    "～",
    "📱",
    None,
]

SURVEYS = [
    "app_MX",
    "app_MX_AB",
    "app_ES",
    "app_BR",
    "app_MX",
    "APP_ES",
    "app_BR ",
    None,
]
TARGETS = ["age", "age", "kids", "kids2", "zip", "", "NA", "～", "📱", None]
VARIABLES = [
    "age",
    "age",
    "age",
    "kids",
    "kids",
    "zip",
    "zip",
    "Kids ",
    "kdis",
    "zíp",
    "",
    "NA",
    None,
]
COUNTRIES = ["ES"] * 8 + [
    "MX",
    "MX",
    "MX",
    "BR",
    "AR",
    "PE",
    "CO",
    "CL",
    "es",
    "MX ",
    "",
    None,
]
BIRTHS = [
    "1997-07-01",
    "1997-06-30",
    "2006-07-01",
    "2006-07-02",
    "1957-01-01",
    "1980-02-29",
    "1970-05-05",
] * 3 + [
    *[
        "2031-01-01",
        "0000-00-00",
        "0000-01-01",
        "1987-02-30",
        "1990-1-1",
        "1990-01-01\n",
        " 1990-01-01",
        "1990",
        None,
    ]
]
SYSTEMS = [
    "31",
    "30.0",
    " 29",
    "28 ",
    "27",
    "-1",
    "32",
    "15.4",
    "15.4.1",
    "3e1",
    "30d",
    "NaN",
    "-Infinity",
    "",
    None,
]
PANELS = [["panel_esp"]] * 4 + [
    ["panel_esp", "panel_MX"],
    ["panel_MX", "panel_MX"],
    [None],
    ["", None],
    [],
    None,
]

# Business rule cutoff timestamps, plus one in a daylight-saving gap.
BOUNDARIES = """
    2022-03-02T00:00:01 2022-03-02T00:03:15 2022-03-27T00:00:01 2022-03-27T02:30:00 2022-05-16T00:00:01
    2022-06-17T00:00:00 2022-06-24T00:00:00""".split()
SIGNUP_TIMES = """
    2016-03-31 2021-11-30 2022-04-01 2022-05-01 2022-05-27 2022-06-01 2022-06-05 2022-06-10 2022-06-15 2022-06-20
    2022-06-26 2022-06-28 2022-07-01""".split()
DATE_KEYS = [
    20220301,
    20220302,
    20220326,
    20220327,
    20220328,
    20220505,
    20220623,
    20220624,
    20220630,
    20220701,
] * 2 + [
    *[
        0,
        19691231,
        19700101,
        20200229,
        20220229,
        20220431,
        20221301,
        2022031,
        99999999,
        -20220302,
        None,
    ]
]
TIME_KEYS = [
    0,
    1,
    2959,
    3000,
    3001,
    23000,
    120000,
    123000,
    130001,
    232959,
    233000,
    235959,
    -1,
    126100,
    240000,
    None,
]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all source tables. Each log table is skewed, with about a third of its rows on one hot key."""
    rng = random.Random(seed)
    choice = rng.choice
    member_ids = [*range(-2, 116), 2**40, 2**62 + 1]
    member_codes = ["NA", "", "a,b", *(f"m{p_id}" for p_id in member_ids[3:])]
    panelist_keys = [*range(40), None]
    device_keys = [*range(30), None]

    def choose_skewed(values: list, hot_key):
        return hot_key if rng.random() < 1 / 3 else choice(values)

    def make_timestamp(base_times: list[str], day_offsets=(0, 0, 0, -7, 7, 14, 1)):
        jitter = timedelta(
            days=choice(day_offsets), microseconds=choice([0, 0, 0, -1, 1, 1_500_000])
        )
        return None if rng.random() < 0.08 else at(choice(base_times)) + jitter

    def make_date():
        return choice(
            [date(2022, 2, 20), date(2022, 5, 10), date(2022, 6, 14)]
        ) + timedelta(rng.randrange(20))

    def generate_with_duplicates(num_rows: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(num_rows)]
        return rows + rng.sample(rows, num_rows // 10)

    def make_member(p_id: int, code: str) -> tuple:
        profile = (
            choice(COUNTRIES),
            choice([1, 2, 1, 2, 0, None]),
            choice(BIRTHS),
            make_timestamp(SIGNUP_TIMES, [0]),
        )
        signup = (
            choice([70] * 8 + [81, None]),
            choice([0, 1, 2, 3, 9, None]),
            choose_skewed([*range(14), None], 0),
            choice(PANELS),
        )
        return (
            p_id,
            code,
            *profile,
            *signup,
            choice(panelist_keys),
            choice(TEXTS),
            choice(["running", "running", "Running", None]),
        )

    def make_event() -> tuple:
        event_type = choice([20, 20, 20, 21, 21, 30, None])
        p_id = (
            choose_skewed([*member_ids, 999, None], 10)
            if event_type != 21
            else choice([*member_ids[:50], 999, None])
        )
        subtype = choice(
            ["CO_0", "CO_1", "CO_2", "CO_3", "CO_0", "co_1", "CO_2 ", "CO_10", None]
        )
        return (
            p_id,
            choice([*range(9), 0, 1, None]),
            event_type,
            subtype,
            make_timestamp(BOUNDARIES),
        )

    def make_answer() -> tuple:
        return (
            choose_skewed([*member_ids, 999, None], 11),
            choice([101, 104, 201, 205, 105, 2, 3, 4, None]),
            choice([1, 2, 5, 99, -1, None]),
        )

    def make_install() -> tuple:
        timestamps = make_timestamp(BOUNDARIES[:5], [0, 0, 0, -7]), make_timestamp(
            BOUNDARIES, [0, -7]
        )
        return (
            choose_skewed([*member_ids, 999, None], 12),
            *timestamps,
            choice(["OPEN", "CLOSED", None]),
            "ios",
            choice(SYSTEMS),
            1,
            choice(TEXTS),
        )

    def make_daily_record() -> tuple:
        record_date = make_date()
        load_date = choice([record_date + timedelta(1), make_date(), None])
        return (
            choose_skewed([*member_codes[:45], "gone"], "m14"),
            choice([record_date] * 12 + [None]),
            load_date,
        )

    def make_activity() -> tuple:
        panelist_key = choose_skewed(panelist_keys, 3)
        device_key = (
            choice([panelist_key, panelist_key, (panelist_key or 0) // 4 * 4, 35, None])
            if panelist_key != 3
            else choice(device_keys[:5])
        )
        activity_type = choice(["all"] * 4 + ["ALL", "web", None])
        return (
            panelist_key,
            device_key,
            choice(DATE_KEYS),
            choice(TIME_KEYS),
            activity_type,
            choice([make_date(), None]),
        )

    def make_mail_event() -> tuple:
        event_type = choice(
            ["Open"] * 12
            + ["Click"] * 4
            + ["Send", "Send", "open", "Bounce", "Complaint", None]
        )
        code = (
            choose_skewed([*member_codes, "gone", None], "m15")
            if event_type == "Open"
            else choice([*member_codes, None])
        )
        project = choice(
            ["study_1", "study_1", "study_2", "study_6", "study_10", "STUDY_1", None]
        )
        return (
            code,
            project,
            event_type,
            make_timestamp(BOUNDARIES[:2], [0]),
            make_timestamp(BOUNDARIES),
            choice(TEXTS),
            choice(TEXTS),
        )

    def make_mapping() -> tuple:
        variable = choice(VARIABLES)
        default_target_id = {"age": 1, "kids": 2, "zip": 4}.get(variable, 5)
        return (
            choose_skewed([*range(12), None], 0),
            variable,
            choice([default_target_id, choice([*range(11), None])]),
        )

    geoloc_codes = [*member_codes[:40], "gone"]
    device_types = ["smartphone"] * 4 + ["Smartphone", None]
    near_duplicate_mappings = [
        (20, "a", 1),
        (21, "a", 1),
        (22, None, 1),
        (23, "", 1),
        (24, "1", None),
    ]
    permission_states = ["ALWAYS", "ALWAYS", "always", "DENIED", None]
    titles = ["FIRST_ACTIVITY_ES"] * 6 + [
        "FIRST ACTIVITY",
        "FIRST\nACTIVITY",
        "FIRSTACTIVITY",
        "first_activity",
        None,
    ]
    region_types = [f"region_{country}" for country in ("ES", "MX", "CL", "PE")]
    return {
        "panelistas": [
            make_member(p_id, code)
            for p_id, code in zip(member_ids, member_codes, strict=True)
        ],
        "eventos_panelista": generate_with_duplicates(550, make_event),
        "panelistas_variables_select": generate_with_duplicates(300, make_answer),
        "panelistas_devices": generate_with_duplicates(160, make_install),
        "geoloc_state": [
            (
                n * n,
                choose_skewed(geoloc_codes, "m13"),
                choice(permission_states),
                make_timestamp(BOUNDARIES),
            )
            for n in range(150)
        ],
        "daily_records": generate_with_duplicates(700, make_daily_record),
        "behav_activity_ft": generate_with_duplicates(1200, make_activity),
        "device_dm": [
            (key, choice(device_types), choice(TEXTS), "idle", 0) for key in range(36)
        ],
        "mail_log": generate_with_duplicates(350, make_mail_event),
        "campanyas": [
            (
                key,
                choice([*TEXTS, "A", "B"]),
                choice([*range(14), None]),
                choice(titles),
            )
            for key in range(13)
        ],
        "connector_mappings": [
            *generate_with_duplicates(130, make_mapping),
            *near_duplicate_mappings,
        ],
        "catalogos": [
            *((key, "encuesta", name) for key, name in enumerate(SURVEYS)),
            *((key, "variable", name) for key, name in enumerate(TARGETS)),
            *(
                (key, "ubicacion", None, region)
                for key, region in enumerate([1, 2, 7, None])
            ),
            *(
                (key, region_type, choice([region_type, "NA", None]))
                for key in (1, 2)
                for region_type in region_types
            ),
        ],
    }
