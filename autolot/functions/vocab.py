"""Vocabularies of the listing record, applied as literal map lookups.

Each lookup is an exact match on the whole lower-cased value, without accent
folding.  The maps are literals, so Catalyst folds them once per query and the
lookup runs inside whole-stage code generation; no join or shuffle is needed.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Make aliases: lower-case spelling -> canonical make.
MAKE_ALIASES = {
    "volkswagen": "Volkswagen",
    "vw": "Volkswagen",
    "mercedes": "Mercedes-Benz",
    "mercedes-benz": "Mercedes-Benz",
    "bmw": "BMW",
    "peugeot": "Peugeot",
    "renault": "Renault",
    "citroen": "Citroën",
    "citroën": "Citroën",
    "toyota": "Toyota",
    "hyundai": "Hyundai",
    "kia": "Kia",
    "ford": "Ford",
    "fiat": "Fiat",
    "seat": "SEAT",
    "skoda": "Škoda",
    "škoda": "Škoda",
    "opel": "Opel",
    "audi": "Audi",
    "dacia": "Dacia",
    "nissan": "Nissan",
    "honda": "Honda",
    "suzuki": "Suzuki",
    "mitsubishi": "Mitsubishi",
    "chevrolet": "Chevrolet",
}

# Fuel texts (French, English and Arabic) -> fuel type.
FUEL_MAP = {
    "essence": "Gasoline",
    "sans plomb": "Gasoline",
    "sp95": "Gasoline",
    "sp98": "Gasoline",
    "diesel": "Diesel",
    "gasoil": "Diesel",
    "gazole": "Diesel",
    "hybride": "Hybrid",
    "hybrid": "Hybrid",
    "électrique": "Electric",
    "electrique": "Electric",
    "electric": "Electric",
    "gpl": "GPL",
    "gaz": "GPL",
    "bi-carburant": "GPL",
    "إيسانس": "Gasoline",
    "ديزل": "Diesel",
    "غازوال": "Diesel",
    "كهربائي": "Electric",
    "غاز": "GPL",
}

# Gearbox texts -> gearbox type.
GEARBOX_MAP = {
    "manuelle": "Manual",
    "manuel": "Manual",
    "mécanique": "Manual",
    "mecanique": "Manual",
    "mechanique": "Manual",
    "automatique": "Automatic",
    "auto": "Automatic",
    "automatik": "Automatic",
    "electrique": "Electric",
    "électrique": "Electric",
    "electrik": "Electric",
    "électrik": "Electric",
}

# Governorate names, Latin and Arabic script -> canonical region.
REGION_MAP = {
    "ariana": "Ariana", "أريانة": "Ariana",
    "beja": "Beja", "باجة": "Beja",
    "ben arous": "Ben Arous", "بن عروس": "Ben Arous",
    "bizerte": "Bizerte", "بنزرت": "Bizerte",
    "gabes": "Gabes", "قابس": "Gabes",
    "gafsa": "Gafsa", "قفصة": "Gafsa",
    "jendouba": "Jendouba", "جندوبة": "Jendouba",
    "kairouan": "Kairouan", "القيروان": "Kairouan",
    "kasserine": "Kasserine", "القصرين": "Kasserine",
    "kebili": "Kebili", "قبلي": "Kebili",
    "kef": "Kef", "الكاف": "Kef",
    "mahdia": "Mehdia", "المهدية": "Mehdia",
    "manouba": "Manouba", "منوبة": "Manouba",
    "medenine": "Medenine", "مدنين": "Medenine",
    "monastir": "Monastir", "المنستير": "Monastir",
    "nabeul": "Nabeul", "نابل": "Nabeul",
    "sfax": "Sfax", "صفاقس": "Sfax",
    "sidi bouzid": "Sidi Bouzid", "سيدي بوزيد": "Sidi Bouzid",
    "siliana": "Siliana", "سليانة": "Siliana",
    "sousse": "Sousse", "سوسة": "Sousse",
    "tataouine": "Tataouine", "تطاوين": "Tataouine",
    "tozeur": "Tozeur", "توزر": "Tozeur",
    "tunis": "Tunis", "تونس": "Tunis",
    "zaghouan": "Zaghouan", "زغوان": "Zaghouan",
}

# Condition texts (lower-cased, stripped) -> condition.
CONDITION_MAP = {
    "très bon": "Great",
    "bon": "Good",
    "moyen": "Fair",
    "mauvais": "Poor",
}

VOCABULARIES = {
    "make": MAKE_ALIASES,
    "fuel": FUEL_MAP,
    "gearbox": GEARBOX_MAP,
    "region": REGION_MAP,
    "condition": CONDITION_MAP,
}


def literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Value for ``key`` in ``mapping``, null on a miss or a null key."""
    return F.try_element_at(literal_map(mapping), key)
