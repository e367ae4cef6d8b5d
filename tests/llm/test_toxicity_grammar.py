"""The composed pattern grammar: readings of made-up sentences, composition, and time by length."""

import random
import time

import pytest

from daymon.llm import toxicity
from daymon.llm.toxicity import MACHINE, MARKS, clauses, negations, quotations, threats

SCANNER = toxicity.Scanner(toxicity.Grammar())


def weight(text):
    return SCANNER.features(text)[0]


def test_reported_speech_ends_with_its_quotation():
    # Made-up sentences for the test.
    assert weight('he wrote "hello". you idiot') == weight("you idiot") == weight("„hello“ you idiot") == weight("«hello» you idiot")
    assert weight("you idiot, he said") == weight("you idiot") / 2 == weight('"you idiot"')
    assert weight('an open " mark\nyou idiot') == weight("you idiot")


def test_threats_need_an_announcement_close_by():
    assert weight("i will eat and then watch how flowers die") == 0 == weight("will you come? flowers die")
    assert weight("i will kill you") == weight("i will soon kill you") > weight("i will not kill you") > 0


def test_composition_equals_one_machine_after_the_other():
    rng = random.Random(1)
    machines = [threats(), negations(), quotations(), clauses()]
    states, state = [m.start for m in machines], MACHINE.start
    for _ in range(5000):
        mark = rng.choice(MARKS)
        state, out = MACHINE.steps[state, mark]
        for i, machine in enumerate(machines):
            states[i], mark = machine.step(states[i], mark)
        assert out == mark


@pytest.mark.parametrize("text", ["you will be an idiot and not kill ", "idiot", '"'])
def test_time_grows_with_length_only(text):
    def seconds(size):
        long = (text * (size // len(text) + 1))[:size]
        start = time.process_time()
        SCANNER.features(long)
        return time.process_time() - start

    seconds(10_000)
    short, long = min(seconds(100_000) for _ in range(3)), seconds(1_000_000)
    assert long < 25 * short + 0.5
