"""Generate labelled PII spans by inserting synthetic PII into corpus passages."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from sondeline.llm.frames import hash_sample, to_valid_utf8
from sondeline.llm.pii_rules import find_rule_spans

_PASSAGE_CHARACTERS = 1000
_EXAMPLE_CHARACTERS = 96

# Template syntax: # is a digit, ^ an uppercase letter, {a|b} a choice and <name> a named slot.
_SLOT_TEMPLATES = {
    "first": "{Anna|David|Elena|James|Jane|John|Laura|Luis|Maria|Mark|Peter|Sarah|<Word>|<Word>}",
    "last": "{Brown|Doe|Dubois|García|Johnson|Miller|Müller|Smith|<Word>|<Word>|<Word>|<Word>}",
    "month": "{January|February|March|April|May|June|July|August|September|October|December}",
    "user": "{<word>|<word>.<word>|<word>_<word>|<word>##|<word>.##}",
    "host": "{example|mail|mail#|<word>|<word>}",
    "top": "{com|org|net|edu|de|fr}",
    "date": "{##/##/####|####-##-##|##.##.####|{#|##} <month> ####|<month> {#|##}, ####}",
}

# (context prefix, value) template pairs for each PII type.
_PII_TEMPLATES = {
    "name": [
        ("{Mr.|Mrs.|Ms.|Dr.|Mr|Dr|Mme} ", "{<first> |}<last>"),
        ("{my name is|My name is|Name:|name:|Dear} ", "<first> <last>"),
    ],
    "address": [
        (
            "{|at |Address: }",
            "{#|##|###|####} <last> {Street|Road|Avenue|Lane|Drive|St|Ave|Rd}",
        ),
        (
            "",
            "{<last>{straße|weg|platz} {#|##}|## rue <last>|Calle <last> ##}, ##### <Word>",
        ),
    ],
    "contact": [
        (
            "{||email }",
            "<user>{ [at] |[at]| (at) |(at)| AT }<host>{ [dot] | (dot) | DOT |.}<top>",
        ),
        (
            "{||write to }",
            "{<user> at <host> dot <top>|<user>@<host>.{|example.}<top>}",
        ),
        (
            "{||call |Tel: }",
            "{(###) ###-####|###-###-####|###.###.####|+# (###) ###-####}",
        ),
        (
            "{call|Tel:|Tel.|phone|Phone:} ",
            "{#### ######|## ## ## ## ##|### ### ####|###-####}",
        ),
    ],
    "identifier": [
        ("{||SSN |SSN: }", "###-##-####"),
        ("{|IBAN |IBAN: }", "^^## #### #### #### #### {##|####}"),
        ("{passport|Passport|Passport no.|licence no.} ", "{^|^^}#######{|#}"),
    ],
    "birth_date": [
        ("{born|born on|Born|DOB|DOB:|date of birth:|Date of birth:} ", "<date>")
    ],
}

# Hard negatives: non-PII text, or values that only a rule's checksum or range check can classify.
_NON_PII_TEMPLATES = [
    "{|on |since |Updated |Date: |published on }<date>",
    "{|version |Version |v}#.{#|##}{|.#|.##.#}{|.}",
    "{#|##|###|####|#####|####-####|##:##|##%|$##.##|#,###,###|pp. ###-###|(####)}",
    "{|order |ISBN |No. |id }{########|################|#### #### #### ####|###-#-##-######-#}",
    "{####-####-####-####|###.###.##.###|##.###.#.##|+##|+# ###}",
    "{the |The |under the |in |}{<Word>|^^^|New|General|Public} <Word>{| <Word>| License|, <Word>}",
    "{<Word> <Word> <Word> <Word> |}<Word> <Word> <Word> <Word>{| <Word> <Word> <Word>}",
    "{<word>|<Word>|^a|^e|^o}{r|rs|s|me|ar}{.|.|} <Word>",
    "{##|###|Chapter #} {<Word>|<word>} {<word>|<Word>}",
    "{look at the|at <word>|the dot|the name of|is|call <word>|Note: <Word>|^^ ^^-^^ #.#|^^^}",
    "{https://|www.|}<host>.<top>{|/<word>|/<word>/####}",
    '{<word> = "<hex>"|<hex>|[<word>]|(<word>)|<word>_<word>}',
]
_SLOT = re.compile(r"\{([^{}]*)\}|<(\w+)>")


def generate_labelled_spans(
    docs: DataFrame,
    num_examples: int = 30_000,
    *,
    max_passages: int = 3000,
    seed: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Generate ``num_examples`` short training examples with ``text`` and ``spans`` columns.

    Context text comes from a hash-based sample of at most ``max_passages`` 1,000-character passages
    of ``docs``, so that the tagger learns what non-PII text looks like in this corpus.
    """
    start = (
        pmod(xxhash64(text_col), length(text_col) + 1).cast("int")
        - _PASSAGE_CHARACTERS // 2
    )
    passage = substring(
        to_valid_utf8(text_col), greatest(start, lit(1)), _PASSAGE_CHARACTERS
    )
    sample = hash_sample(docs.select(passage.alias("passage")), max_passages).collect()
    generator = _ExampleGenerator(
        random.Random(seed), "\n".join(row.passage for row in sample)
    )
    examples = pa.Table.from_pylist([generator.example() for _ in range(num_examples)])
    return docs.sparkSession.createDataFrame(examples)


class _ExampleGenerator:
    def __init__(self, rng: random.Random, corpus: str):
        self.chance, self.pick = rng, rng.choice
        characters = list(corpus)
        for _, start, end in find_rule_spans(corpus):
            characters[start:end] = [""] * (end - start)
        letters = string.ascii_lowercase
        random_words = ["".join(rng.choices(letters, k=3 + n % 6)) for n in range(999)]
        self.corpus = " ".join(["".join(characters), *random_words])
        self.words = random_words + re.findall(
            r"\b[^\W\d_]{3,9}\b", self.corpus[:10_000].lower()
        )

    def example(self) -> dict:
        """Generate filler text containing one PII value, a hard negative, or neither."""
        text = self.filler(self.chance.randrange(40))
        spans = []
        draw = self.chance.random()
        if self.chance.random() < 0.2:
            text = f"{self.fill(self.pick(_NON_PII_TEMPLATES))} {self.filler(4)}"[-40:]
        text += self.pick("    \n") * bool(text)
        if draw < 0.5:
            kind = self.pick(
                [kind for kind, templates in _PII_TEMPLATES.items() for _ in templates]
            )
            prefix, value = map(self.fill, self.pick(_PII_TEMPLATES[kind]))
            text += prefix + value
            spans.append(
                {"kind": kind, "start": len(text) - len(value), "end": len(text)}
            )
        elif draw < 0.54:
            text += " ".join([self.fill("{<Word>|<Word>|<word>|St|Street|Mr}")] * 30)[
                :70
            ]
        elif draw < 0.8:
            text += self.fill(self.pick(_NON_PII_TEMPLATES))
        text += self.pick([" ", " ", " ", ", ", ". ", ".\n", "\n"]) * (draw < 0.8)
        suffix = self.filler(self.pick([_EXAMPLE_CHARACTERS] * 3 + [0]) - len(text))
        return {"text": text + suffix, "spans": spans}

    def filler(self, max_length: int) -> str:
        start = self.corpus.find(" ", self.chance.randrange(len(self.corpus))) + 1
        return self.corpus[start : start + max(max_length, 0)].rstrip()

    def fill(self, template: str) -> str:
        while _SLOT.search(template):
            template = _SLOT.sub(self.slot, template)
        alphabets = {"#": string.digits, "^": string.ascii_uppercase}
        return "".join(
            self.pick(alphabets[c]) if c in alphabets else c for c in template
        )

    def slot(self, match: re.Match) -> str:
        match match[2]:
            case None:
                return self.pick(match[1].split("|"))
            case "word":
                return self.pick(self.words)
            case "Word":
                return self.pick(self.words).capitalize()
            case "hex":
                return format(self.chance.getrandbits(160), self.pick("xxX"))
            case slot_name:
                return _SLOT_TEMPLATES[slot_name]
