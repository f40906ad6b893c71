"""Personal data replaced by surrogates of the same kind and format.

E-mail addresses, IP addresses, phone, card and other long numbers, and people's
names are replaced. A surrogate is drawn from a keyed hash of what it stands for, so
one entity has one surrogate in all documents and spellings, and the original can't be
found without the key. Letters replace letters and digits replace digits; a given name
becomes one of the same gender and language, a surname one of the same script.

Surrogates are checked against each other and against all originals; whoever loses
draws again, until every entity of the corpus has its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import ROW, Scratch

ATTEMPTS = 8

#: Given names that mark a person; each is replaced by another one of its group.
GIVEN_NAMES = {
    "female": "Anna Emma Julia Laura Maria Marie Sarah Sofia",
    "male": "David James John Michael Paul Peter Robert Thomas",
    "english_female": "Abigail Alexandra Alice Amanda Amy Angela Ashley Barbara Betty Brenda Carol Catherine Charlotte Chloe Christine Cynthia Deborah Diana Donna Dorothy Elizabeth Emily Ellen Evelyn Fiona Hannah Heather Helen Isabella Jacqueline Jane Janet Jennifer Jessica Joan Joyce Judith Karen Kathleen Kelly Kimberly Linda Lisa Lucy Margaret Mary Megan Melissa Michelle Nancy Nicole Olivia Pamela Patricia Rachel Rebecca Ruth Samantha Sandra Sharon Shirley Sophie Stephanie Susan Theresa Victoria Virginia",
    "english_male": "Aaron Adam Alan Albert Alexander Andrew Anthony Arthur Benjamin Brandon Brian Bruce Carl Charles Christopher Daniel Dennis Donald Douglas Edward Eric Ethan Eugene Frank Gary George Gerald Gregory Graham Harold Harry Howard Hugh Ian Henry Jack Jacob Jason Jeffrey Jeremy Jerry Joe Jonathan Joseph Joshua Justin Keith Kenneth Kevin Larry Lawrence Leonard Liam Logan Louis Mark Matthew Neil Nathan Nicholas Noah Oliver Oscar Patrick Philip Ralph Raymond Richard Roger Ronald Roy Ryan Samuel Scott Simon Stephen Steven Stuart Timothy Tyler Vincent Walter Wayne William",
    "german_female": "Andrea Angelika Anja Anke Annette Antje Astrid Barbara Beate Bettina Birgit Brigitte Carola Christa Claudia Cornelia Doris Elke Erika Eva Franziska Frieda Gabriele Gisela Greta Heike Helga Ilse Ines Ingrid Johanna Jutta Karin Katharina Katja Katrin Kerstin Kirsten Lena Leonie Lieselotte Manuela Marion Marlene Martina Mathilda Melanie Mia Miriam Monika Nadine Nina Petra Renate Sabine Sigrid Silke Simone Stefanie Susanne Tanja Ulrike Ursula Ute Vanessa Waltraud",
    "german_male": "Andreas Anton August Axel Benedikt Bernd Bernhard Björn Christian Dieter Dietmar Dirk Eberhard Egon Emil Erich Ernst Erwin Fabian Felix Florian Friedrich Fritz Georg Gerhard Günter Günther Hans Heinrich Heinz Helmut Herbert Hermann Holger Horst Jan Jens Joachim Johannes Jonas Jörg Jürgen Karl Klaus Kurt Lars Leon Lothar Ludwig Lukas Manfred Markus Martin Matthias Maximilian Moritz Niklas Norbert Olaf Otto Rainer Ralf Rolf Rüdiger Sebastian Stefan Sven Tobias Thorsten Torsten Udo Ulrich Uwe Volker Werner Wilhelm Wolfgang",
    "french_female": "Adèle Agnès Amélie Anaïs Anne Aurélie Béatrice Brigitte Camille Caroline Cécile Céline Chantal Claire Clémence Corinne Delphine Dominique Élise Élodie Émilie Florence Françoise Geneviève Hélène Inès Isabelle Jeanne Juliette Léa Louise Lucie Madeleine Manon Margaux Martine Mathilde Monique Nathalie Odile Pauline Sandrine Simone Solène Sylvie Valérie Véronique Virginie",
    "french_male": "Alain André Antoine Arnaud Baptiste Benoît Bernard Bruno Cédric Christophe Claude Clément Denis Didier Émile Éric Étienne Fabrice François Frédéric Gérard Gilles Guillaume Henri Hugo Jacques Jean Jérôme Julien Laurent Luc Lucas Marc Marcel Mathieu Maxime Michel Nicolas Olivier Pascal Philippe Pierre Quentin Raphaël Rémi René Romain Sébastien Serge Stéphane Théo Thierry Xavier Yves",
    "spanish_female": "Alba Alejandra Alicia Ana Ángela Beatriz Blanca Carla Carmen Carolina Catalina Concepción Cristina Daniela Dolores Elena Esperanza Esther Fernanda Gabriela Gloria Guadalupe Inés Irene Isabel Josefa Juana Julieta Lourdes Lucía Luisa Marina Marta María Mercedes Montserrat Natalia Nuria Paula Pilar Raquel Rocío Rosa Sara Silvia Sofía Teresa Valentina Verónica Ximena Yolanda",
    "spanish_male": "Adrián Agustín Alberto Alejandro Alfonso Álvaro Andrés Ángel Antonio Arturo Carlos César Cristian Diego Eduardo Emilio Enrique Ernesto Esteban Federico Felipe Fernando Francisco Gabriel Gonzalo Guillermo Gustavo Héctor Ignacio Iván Jaime Javier Jesús Joaquín Jorge José Juan Julio Luis Manuel Marcos Mario Mateo Miguel Óscar Pablo Pedro Rafael Ramón Raúl Ricardo Roberto Rodrigo Salvador Santiago Sergio Tomás Vicente Víctor",
    "russian_female": "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "russian_male": "Александр Андрей Дмитрий Иван Михаил Николай Сергей Юрий",
    "more_russian_female": "Алина Алла Анастасия Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елизавета Жанна Зинаида Ксения Лариса Лидия Любовь Людмила Маргарита Марина Надежда Нина Оксана Полина Раиса Софья Тамара Юлия",
    "more_russian_male": "Алексей Анатолий Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Вячеслав Геннадий Георгий Григорий Даниил Денис Евгений Егор Игорь Илья Кирилл Константин Леонид Максим Никита Олег Павел Пётр Роман Руслан Степан Тимофей Фёдор",
}
SYLLABLES = {"latin": "ba den fer gar hol kin lor mar nel pon ros sen tal ver wil zan".split()}
SYLLABLES["cyrillic"] = "бар вел гор дол зим кор лан мир нов пол рос сан тар фед шук яков".split()


def _any_of(words: Iterable[str]) -> str:
    """Pattern of the given words that shares their beginnings, so that a mismatch shows early."""
    rests: dict[str, set[str]] = {}
    for word in words:
        rests.setdefault(word[:1], set()).add(word[1:])
    parts = [first + (_any_of(rest) if rest != {""} else "") for first, rest in sorted(rests.items(), reverse=True)]
    return parts[0] if len(parts) == 1 else f"(?:{'|'.join(parts)})"


EMAIL = r"[A-Za-z0-9_%+-][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
PHONE = r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)"
#: Without a country code: French, Spanish and Russian groups, then an area code with its 0.
NATIONAL = "|".join(
    rf"(?<![\w+.,]){digits}(?![\w]|[.,]\d)"
    for digits in (
        r"0[1-9](?:[ .-]?\d{2}){4}",
        r"[6-9]\d{2}(?:(?:[ .-]\d{3}){2}|(?:[ .-]\d{2}){3})",
        r"9\d[ .-]\d{3}[ .-]\d{2}[ .-]\d{2}",
        r"8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]?\d{2}[ -]?\d{2}",
        r"(?:\(0\d{2,4}\)|0\d{2,4})[ /-]{1,3}\d{3,8}(?:[ -]\d{2,5})?",
        r"0[1-9]\d{8,10}",
    )
)
NUMBER = r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?!\w)"
#: What stands before a phone number's national part: a country code, or the digit dialled inside the country.
BEFORE_NATIONAL = (
    r"^(?:(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})\D*0?|0|8(?=(?:\D*\d){10}$))"
)
ENTITY = "|".join((EMAIL, IP, PHONE, NUMBER, NATIONAL))

NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?"
_GIVEN = _any_of(name for names in GIVEN_NAMES.values() for name in names.split())
_SECOND = r"(?:[ ](?:y[ ])?(?:\p{Lu}\p{Ll}+[eé]z|Garc[ií]a|Ruiz|D[ií]az|Torres|Romero|Moreno|Navarro|Ramos|Castro|Ortega|Rubio|Molina|Silva|Flores|Vargas|Reyes|Cruz)(?!\p{L}))?"
_SURNAME = rf"(?:(?:van|von|der|den|de|del|la|las|los|di|da|dos|du|le|zu)[ ]){{0,3}}{NAME}(?:-{NAME})?{_SECOND}(?!\p{{L}})"
#: Titles, and phrases with which people give their name.
LEAD = (
    r"(?:(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Señorita|Sra?|Srta|Doña|[Гг]осподин|[Гг]оспожа|г-н|г-жа)\.?|M\."
    r"|[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут)[ ])+"
)
_OFFICE = r"(?!(?:President|Chairman|Speaker|Minister|Präsident|Président|Presidente|Bundeskanzler|Doktor|Professor)\p{L}*)"
PERSON = rf"(?<!\p{{L}})(?:{_GIVEN}(?:[ -](?:{_GIVEN}|\p{{Lu}}\.))*[ ]{_SURNAME}|{LEAD}{_OFFICE}(?:(?:{NAME}|\p{{Lu}}\.)[ -])?{_SURNAME})"


def person_names(text: Column) -> Column:
    """Given names and surnames of all people found in a text, word by word."""
    people = F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), lambda m: F.regexp_replace(m, f"^{LEAD}", ""))
    names = F.array_distinct(F.flatten(F.transform(people, lambda m: F.regexp_extract_all(m, F.lit(rf"{NAME}(?!\.)"), F.lit(0)))))
    nouns = F.regexp_extract_all(text, F.lit(rf"(?<!\p{{L}}){BEFORE_NOUN}[ ]({NAME})(?!\p{{L}})"), F.lit(1))
    return F.when(F.size(names) > 0, F.array_except(names, nouns)).otherwise(names)


#: Names that are also words. On their own, they count as names only inside a sentence.
ALSO_WORDS = (
    "Baker Banks Bell Berry Bill Bishop Black Brooks Brown Bush Carpenter Carter Chase Cook Cross Day Dean Drew Fields Fisher Ford Forest "
    "Fox Frank Gold Good Grace Grant Gray Green Hall Heath Hill Hope Hunt Hunter Iris Ivy Jack Joy King Knight Lake Lane Lily Little Long "
    "Love March Mark Marsh Mason Miller Moon Page Park Parks Pike Pollen Pope Porter Price Ray Read Rich Rivers Robin Rock Rose Sharp Short "
    "Silver Smith Snow Stone Strong Summer Summers Taylor Walker Ward Waters Weaver Wells West White Will Winter Wise Wolf Wood Woods Young"
).split()
#: German words before a noun. A capitalised word that a text uses after one of them is a noun, not a surname.
BEFORE_NOUN = (
    r"(?:[Dd](?:er|ie|as|en|em|es)|(?:[Ee]|[Kk]e|[Mm]e|[Dd]e|[Ss]e)in(?:e[mnrs]?)?|[Ii]hre?[mnrs]?|[Uu]nsere?[mnrs]?"
    r"|[Ii]m|[Aa]m|[Zz]u[mr]|[Vv]om|[Bb]eim|[Ii]ns|[Dd]iese[mnrs]?|[Vv]iele|[Aa]lle|[Ee]inige|[Mm]ehr|[Oo]hne)"
)


def other_given_names(key: str) -> dict[str, str]:
    """Another given name of the same group for each, by a keyed order: no two share one."""
    others: dict[str, str] = {}
    for names in GIVEN_NAMES.values():
        own = [name for name in names.split() if name not in others]
        own.sort(key=lambda name: hashlib.sha256(f"{key}\n{name}".encode()).digest())
        others |= dict(zip(own, own[1:] + own[:1]))
    return others


def _kind(entity: Column) -> Column:
    is_ip = entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$")
    return F.when(entity.contains("@"), "email").when(is_ip, "ip").when(entity.rlike(r"\p{L}"), "person").otherwise("number")


def identity(entity: Column) -> Column:
    """What all spellings of an entity share: a phone's national number, other numbers' digits, an address in lower case."""
    phone = F.regexp_replace(entity, BEFORE_NATIONAL, "")
    number = F.regexp_replace(F.when(entity.rlike(f"^(?:{NUMBER})$"), entity).otherwise(phone), r"\D", "")
    return F.when(_kind(entity) == "email", F.lower(entity)).when(_kind(entity) == "number", number).otherwise(entity)


def _draw(digest: Column, i: Column | int, n: int) -> Column:
    """The i-th number below n drawn from a hex digest."""
    place = F.pmod(F.lit(i) if isinstance(i, int) else i, F.lit(31)) * 4 + 1
    return F.pmod(F.conv(F.substring(digest, place, F.lit(4)), 16, 10).cast("int"), F.lit(n))


def _same_format(text: Column, digest: Column) -> Column:
    """Letters for letters and digits for digits; other characters stay."""

    def swap(c: Column, i: Column) -> Column:
        letter = F.char(_draw(digest, i, 26) + 97)
        digit = _draw(digest, i, 10).cast("string")
        return F.when(c.rlike("[a-z]"), letter).when(c.rlike("[0-9]"), digit).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def surrogate(entity: Column, kind: Column, key: str, attempt: int) -> Column:
    """Keyed replacement of an identity; another attempt gives another one."""

    def digest(value: Column) -> Column:
        return F.sha2(F.concat_ws("\n", F.lit(key), kind, F.lit(attempt), value), 512)

    whole = digest(entity)
    host = F.substring_index(entity, "@", -1)
    name, top = F.regexp_extract(host, r"^(.*)(\.[^.]*)$", 1), F.regexp_extract(host, r"^(.*)(\.[^.]*)$", 2)
    email = F.concat(_same_format(F.substring_index(entity, "@", 1), whole), F.lit("@"), _same_format(name, digest(host)), top)
    ip = F.concat_ws(".", *[(_draw(whole, i, 223) + 1).cast("string") for i in range(4)])
    parts = F.when(entity.rlike(r"^\p{IsCyrillic}"), F.array(*map(F.lit, SYLLABLES["cyrillic"]))).otherwise(F.array(*map(F.lit, SYLLABLES["latin"])))
    person = F.initcap(F.concat(*[F.get(parts, _draw(whole, i, 16)) for i in range(1, 4 + attempt)]))
    number = F.concat(F.substring(entity, 1, 1), _same_format(F.substring(entity, 2, 99), whole))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "person", person).otherwise(number)


def _format(kind: Column, entity: Column) -> Column:
    """What entities share that can be swapped for each other."""
    plain = F.regexp_replace(F.regexp_replace(entity, "[0-9]", "0"), "[a-z]", "a")
    return F.when(kind == "ip", "").otherwise(plain)


def _assign(scratch: Scratch, entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each (kind, entity), distinct from all others and from all entities.

    Where so many entities share a format that draws keep colliding, the entities of
    that format are handed round among each other in a keyed order instead.
    """
    left, given = entities, None
    for attempt in range(ATTEMPTS):
        drawn = left.withColumn("new", surrogate(F.col("entity"), F.col("kind"), key, attempt))
        first = drawn.groupBy("kind", "new").agg(F.min("entity").alias("entity"))
        taken = entities.select("kind", F.col("entity").alias("new"))
        taken = taken if given is None else taken.union(given.select("kind", "new"))
        won = scratch.save(f"won-{attempt}", first.join(taken, ["kind", "new"], "left_anti").select("kind", "entity", "new"))
        given = won if given is None else given.union(won)
        left = scratch.save(f"left-{attempt}", left.join(won, ["kind", "entity"], "left_anti"))
        if left.isEmpty():
            return given
    form = _format(F.col("kind"), F.col("entity")).alias("form")
    full = left.select("kind", form).distinct()
    order = Window.partitionBy("kind", "form").orderBy(F.sha2(F.concat_ws("\n", F.lit(key), "entity"), 256))
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turned = entities.withColumn("form", form).join(full, ["kind", "form"], "left_semi")
    turned = turned.withColumn("new", F.coalesce(F.lead("entity").over(order), F.first("entity").over(everyone)))
    return given.withColumn("form", form).join(full, ["kind", "form"], "left_anti").drop("form").union(turned.select("kind", "entity", "new"))


def _written_like(mention: Column, new: Column) -> Column:
    """Put the digits of `new` where the mention of a number has its last ones; a country code before them stays."""
    before = F.length(F.regexp_replace(mention, r"\D", "")) - F.length(new)
    start = F.struct(F.lit("").alias("text"), (1 - before).alias("at"))

    def put(state: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        text = F.concat(state["text"], F.when(digit & (state["at"] > 0), F.substring(new, state["at"], F.lit(1))).otherwise(c))
        return F.struct(text.alias("text"), (state["at"] + digit.cast("int")).alias("at"))

    return F.when(_kind(mention) == "number", F.aggregate(F.split(mention, ""), start, put, lambda s: s["text"])).otherwise(new)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Documents with every detected entity replaced, as rows (doc_id, text, n_replaced).

    `docs` needs doc_id and text; other columns are ignored. Texts without entities,
    null and empty ones included, stay as they are. Repeated rows are replaced alike.
    A person is found by a known given name, a title or a phrase such as "my name is";
    each of the person's names is then replaced wherever the document has it as a word.
    Names that are words too (Brown, Mark) are left where they begin a sentence,
    and what a text uses as a German noun is no surname.
    Names next to each other count as one replacement.
    `key` is a secret; the same key gives the same surrogates for the same corpus.
    """
    scratch = Scratch(docs.sparkSession, "surrogates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = F.concat(F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))), person_names(F.col("text")))
    # Every text is searched and written once; only those with mentions are touched again.
    texts = scratch.number_rows(texts.withColumn("mentions", F.coalesce(found, F.array().cast("array<string>"))))
    some = texts.where(F.size("mentions") > 0)
    mentions = some.select(F.col(ROW).alias("row"), F.explode("mentions").alias("mention"))
    mentions = mentions.select("row", "mention", _kind(F.col("mention")).alias("kind"), identity(F.col("mention")).alias("entity"))
    mentions = scratch.save("mentions", mentions.distinct())
    others = F.create_map(*[F.lit(x) for pair in other_given_names(key).items() for x in pair])
    given = F.when(F.col("kind") == "person", F.element_at(others, F.col("entity")))
    entities = scratch.save("entities", mentions.where(given.isNull()).select("kind", "entity").distinct())
    new = mentions.join(_assign(scratch, entities, key), ["kind", "entity"], "left").withColumn("new", F.coalesce(given, "new"))
    pair = F.struct("mention", _written_like(F.col("mention"), F.col("new")).alias("new"))

    def listed(also_words: bool) -> Column:
        chosen = (F.col("kind") == "person") & (F.col("mention").isin(ALSO_WORDS) == also_words)
        return F.array_join(F.collect_set(F.when(chosen, F.col("mention"))), "|")

    swaps = new.groupBy(F.col("row").alias("of_row")).agg(
        F.map_from_entries(F.collect_list(pair)).alias("swaps"), listed(False).alias("names"), listed(True).alias("words")
    )
    joined = some.join(scratch.save("swaps", swaps), F.col(ROW) == F.col("of_row"))
    # A name that is a word too stands for a person next to another name, or inside a sentence.
    every = F.concat_ws("|", *(F.nullif(F.col(c), F.lit("")) for c in ("names", "words")))
    beside = F.concat(F.lit(r"(?:(?<=(?<!\p{L})(?:"), every, F.lit(r")[ -])|(?=\p{L}+[ -](?:"), every, F.lit(r")(?!\p{L}))|(?<=[\p{L},][ ]))(?:"))
    word = F.when(F.col("words") != "", F.concat(beside, "words", F.lit(")")))
    plain = F.when(F.col("names") != "", F.concat(F.lit("(?:"), "names", F.lit(")")))
    name = F.concat(F.lit("(?:"), F.concat_ws("|", plain, word), F.lit(r")(?!\p{L})"))
    one = F.concat(F.lit(ENTITY + r"|(?<!\p{L})"), name)
    several = F.concat(one, F.lit("(?:[ -]"), name, F.lit(")*"))

    def replaced(pattern: Column) -> Column:
        new = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda m: F.coalesce(F.element_at("swaps", m), m))
        return F.array_join(F.zip_with(F.split("text", pattern, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    named = every != ""
    changed = joined.select(
        "doc_id",
        F.when(named, replaced(one)).otherwise(replaced(F.lit(ENTITY))).alias("text"),
        F.when(named, F.regexp_count("text", several)).otherwise(F.regexp_count("text", F.lit(ENTITY))).cast("long").alias("n_replaced"),
    )
    return changed.union(texts.where(F.size("mentions") == 0).select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced")))
