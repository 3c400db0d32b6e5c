import random

import pytest

from crashlens.operators.versions import PERSON_KEY
from crashlens.plans import belt_effect, jobs

COLUMNS = ("CRASH_ID long, UNIT_NBR long, PRSN_NBR long, IMPACT_SPEED_MPH int, PRSN_AGE int, VEH_MOD_YEAR int, "
           "PRSN_GNDR_ID string, VEH_BODY_STYL_ID string, killed boolean, belted boolean")


def test_a_planted_effect_is_recovered(spark):
    """Made-up people: speed makes both driving unbelted and dying likelier; a missing belt adds 0.2."""
    rng = random.Random(4)
    rows = []
    for i in range(24_000):
        speed = rng.choice([None, *range(10, 90)])
        fast = (speed or 40) / 90
        belted = rng.random() > 0.25 * fast
        killed = rng.random() < 0.05 + 0.4 * fast + 0.2 * (not belted)
        rows.append((i, 1, 1, speed, rng.randint(16, 90), rng.choice([None, 2005, 2015]), rng.choice(["MALE", "FEMALE", None]), rng.choice("ABC"), killed, belted))
    people = spark.createDataFrame(rows, COLUMNS)
    pairs = belt_effect.matched_pairs(people)
    shares = belt_effect.death_shares(pairs).first()
    unbelted = sum(not r[-1] for r in rows)
    assert shares.pairs >= 0.95 * unbelted
    assert shares.at_least < 0.2 < shares.at_most and shares.at_most - shares.at_least < 0.1
    apart = {(r.stage, r.attribute): r.apart for r in belt_effect.balance(people, pairs).collect()}
    assert apart["before", "IMPACT_SPEED_MPH"] > 0.3
    assert all(v <= 0.07 for (stage, _), v in apart.items() if stage == "after")


@pytest.mark.parametrize("tag", ["sf0.01", "odd"])
def test_nobody_is_in_two_pairs(spark, data_root, tag):
    pairs = jobs.belt_effect_on_death(spark, f"{data_root}/{tag}").toPandas()
    assert not pairs.duplicated(list(PERSON_KEY)).any() and len(pairs) > 0
    assert not pairs.duplicated([f"belted_{k.lower()}" for k in PERSON_KEY]).any()
    assert not pairs.isna().any().any()
