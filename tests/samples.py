"""Hospital test data. All patients, notes and malformed values are synthetic."""

import random
from datetime import datetime, timedelta

HOT_PATIENT = "unidentified"

_DIAGNOSES = (
    "Prediabetes",
    "Congestive HEART FAILURE",
    "heart  failure",
    "Kidney damage from diabetes",
    "Heatstroke",
    "Old myocardial infarction, with hypertension",
    "Chronic Obstructive cough",
    'Said "fine",\nthen left\\right',
    "Übelkeit",
    "",
)
_READINGS = (
    "98.0",
    "120",
    "-3.5",
    "0",
    "7,2",
    "<5",
    " 98.0",
    "1e3",
    "5.",
    "12\n",
    "NaN",
    "",
)
_INVALID_TIMESTAMPS = (
    "2023-02-29",
    "2024-01-01T24:00:00",
    "2024-1-1",
    "soon",
    "2024-01-01Z",
    "NA",
    "",
)


def at(text):
    """Parse an ISO string as a wall-clock datetime, or return ``None`` if it is null or empty."""
    return datetime.fromisoformat(text) if text else None


def make_visit(
    encounter_id, patient, start, stop, encounter_class="inpatient", **extra_fields
):
    return {
        "id": encounter_id,
        "patient": patient,
        "encounterclass": encounter_class,
        "start_time": at(start),
        "stop_time": at(stop),
        **extra_fields,
    }


def make_message(
    message_id, encounter_id, patient, start, stop, encounter_class="inpatient"
):
    return {
        "message_id": message_id,
        "sent_at": datetime(2024, 10, 1) + timedelta(minutes=message_id),
        "id": encounter_id,
        "patient": patient,
        "encounterclass": encounter_class,
        "start_text": start,
        "stop_text": stop,
    }


def generate_messy_tables(seed, num_visits=600):
    """Generate all tables with nulls, ties, duplicates and orphaned foreign keys.

    About a third of patient references use one hot key to simulate skew.
    """
    rng = random.Random(seed)
    patient_ids = [f"p{i}" for i in range(num_visits // 12)] + ["", "ｚ", "😀"]

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def choice_or_null(*values):
        return maybe_null(rng.choice(values))

    def random_patient_id():
        return maybe_null(
            HOT_PATIENT if rng.random() < 1 / 3 else rng.choice(patient_ids)
        )

    def random_timestamp():
        """Sample from a coarse time grid so ties and exact lookback boundaries are common."""
        offset = timedelta(
            days=5 * rng.randrange(360), seconds=rng.choice((0, 0, 0, 1, -1))
        )
        return datetime(2020, 3, 8, 2, 30) + offset

    def random_interval(max_days=5):
        start = random_timestamp()
        hours = rng.choice((-1, 0, 3, 23, 24, 96, 24 * max_days))
        return {
            "start_time": maybe_null(start),
            "stop_time": maybe_null(start + timedelta(hours=hours)),
        }

    def random_encounter_id():
        return maybe_null(f"e{rng.randrange(num_visits + num_visits // 10)}")

    def generate_rows(count, row_factory, **overrides):
        """Generate ``count`` rows plus 5% duplicates.

        Also append ``count // 2`` copies of the first row with ``overrides`` applied.
        """
        rows = [row_factory() for _ in range(count)]
        return (
            rows
            + rng.sample(rows, count // 20)
            + [{**rows[0], **overrides}] * (count // 2)
        )

    def random_time_string():
        suffix = rng.choice(("Z", "", "-05:00", ".25+05:30"))
        if rng.random() < 0.1:
            return rng.choice(_INVALID_TIMESTAMPS)
        return choice_or_null(
            random_timestamp().isoformat(rng.choice("T ")) + suffix,
            random_timestamp().date().isoformat(),
        )

    def random_foreign_keys():
        return {"patient": random_patient_id(), "encounter": random_encounter_id()}

    classes = (
        "inpatient",
        "inpatient",
        "emergency",
        "emergency",
        "Inpatient",
        "home",
        "",
        "NA",
    )
    message_ids = iter(rng.sample(range(10 * num_visits), num_visits))
    return {
        "patients": [
            {
                "id": patient_id,
                "birthdate": maybe_null(datetime(rng.randrange(1930, 2030), 2, 28)),
                "deathdate": random_timestamp() if rng.random() < 0.2 else None,
                "gender": choice_or_null("F", "M", "f", "0"),
                "race": choice_or_null(
                    "white", "White", "white ", "métis", "asian", "ｚ", "😀"
                ),
                "ethnicity": choice_or_null("hispanic", "nonhispanic", ""),
                "address": choice_or_null("1 Test Row, Flat 2", " padded ", "NULL"),
            }
            for patient_id in (HOT_PATIENT, *patient_ids[3:])
        ],
        "encounters": [
            {
                "id": f"e{i}",
                "patient": random_patient_id(),
                "encounterclass": choice_or_null(*classes),
                "organization": choice_or_null("north", "north", "south"),
                "total_claim_cost": choice_or_null(12.5, 1e-7, 3e12),
                **random_interval(),
            }
            for i in range(num_visits)
        ]
        + [
            make_visit(
                "rescored",
                HOT_PATIENT,
                "2020-03-01",
                "2020-03-02",
                organization="north",
            )
        ],
        "conditions": generate_rows(
            num_visits // 2,
            lambda: {
                **random_foreign_keys(),
                **random_interval(),
                "description": choice_or_null(*_DIAGNOSES),
            },
        ),
        "medications": generate_rows(
            num_visits,
            lambda: {
                **random_foreign_keys(),
                **random_interval(400),
                "code": choice_or_null(*"abcdefgA"),
            },
        ),
        "procedure_records": generate_rows(num_visits // 2, random_foreign_keys),
        "observations": generate_rows(
            num_visits,
            lambda: {
                **random_foreign_keys(),
                "observed_at": maybe_null(random_timestamp()),
                "code": choice_or_null(
                    "systolic", "glucose", "creatinine", "Glucose", "pulse"
                ),
                "reading": choice_or_null(*_READINGS),
            },
        ),
        "risk_scores": generate_rows(
            2 * num_visits,
            lambda: {
                "encounter": random_encounter_id(),
                "model_name": choice_or_null(
                    *["first", "second"] * 20, f"rare{rng.randrange(12)}"
                ),
                "scored_at": maybe_null(random_timestamp()),
                "score": choice_or_null(
                    rng.random(), rng.randrange(11) / 10, -1.0, float("nan"), 0.5
                ),
            },
            encounter="rescored",
            model_name="second",
            score=0.7,
        ),
        "encounter_feed": generate_rows(
            num_visits // 2,
            lambda: make_message(
                next(message_ids),
                random_encounter_id(),
                random_patient_id(),
                random_time_string(),
                random_time_string(),
                choice_or_null(*classes),
            ),
        ),
    }
