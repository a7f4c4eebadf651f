"""Vocabularies: keyword lists, whitelists, ordered rules and lookup tables.

Every list is in priority order where order matters. They are plain data so a
caller can pass a variant to any operator that uses them.
"""

from __future__ import annotations

# Sale / rent intent keywords, searched as lower-case substrings.
RENT_WORDS = [
    "сдаётся", "сдается", "сдам", "сдаю", "аренда", "аренду",
    "посуточно", "помесячно",
    "ижарага", "ижара", "ijaraga", "ijara", "ijaraga beriladi",
    "topshiriladi", "арендага",
    "for rent", "to rent", "lease", "tenant",
]
SALE_WORDS = [
    "продаётся", "продается", "продам", "продаю", "продажа",
    "сотилади", "sotiladi", "sotaman", "sotuv", "sotish",
    "ипотека", "рассрочка", "ipoteka",
    "for sale", "sell", "selling", "mortgage",
]

# Housing type whitelist: exact raw value -> class. Anything else is null.
HOUSING_TYPES = {
    "new building": "new building",
    "resale": "resale",
    "Новостройка": "new building",
    "новостройка": "new building",
    "Новостройка.": "new building",
    "Вторичка,кирпичный дом.": "new building",
}

# District spellings mapped straight to a clean name (lower-cased key).
DISTRICT_OVERRIDES = {
    "mirzo-ulugbek district": "Mirzo Ulugbek",
    "yunusabad district": "Yunusabad",
    "yakkasaray district": "Yakkasaray",
    "mirabad district": "Mirabad",
    "yashnabad district": "Yashnabad",
    "chilanzar district": "Chilanzar",
    "shaykhantakhur district": "Shaykhantakhur",
    "sergeli district": "Sergeli",
    "uchtepa district": "Uchtepa",
    "алмазарский район": "Almazar",
    "бектемирский район": "Bektemir",
    "мирабад": "Mirabad",
    "учтепа": "Uchtepa",
    "samarkand": "Samarkand",
    "bukhara": "Bukhara",
    "navoiy": "Navoiy",
}
# Generic words removed from district names, in this order.
DISTRICT_REMOVALS = [" district", " район", "ский", "ская", "ское"]

# Cyrillic (Russian and Uzbek) to Latin transliteration of lower-case letters.
CYRILLIC_TO_LATIN = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d",
    "е": "e", "ё": "yo", "ж": "zh", "з": "z", "и": "i",
    "й": "y", "к": "k", "л": "l", "м": "m", "н": "n",
    "о": "o", "п": "p", "р": "r", "с": "s", "т": "t",
    "у": "u", "ф": "f", "х": "kh", "ц": "ts", "ч": "ch",
    "ш": "sh", "щ": "shch", "ъ": "", "ы": "y", "ь": "",
    "э": "e", "ю": "yu", "я": "ya",
    "ў": "o", "қ": "q", "ғ": "g", "ҳ": "h",
}

# Ordered category rules. Each rule is (class, exact values, substrings): the
# lower-cased, trimmed value takes the first class whose exact list holds it or
# one of whose substrings it contains; values containing "css" are null first.
BUILDING_TYPE_RULES = [
    ("brick", [], ["кирп", "brick"]),
    ("panel", [], ["панел", "panel"]),
    ("monolith", [], ["монолит", "monolith"]),
    ("block", [], ["блок", "block", "газоблок"]),
    ("wood", [], ["дерев"]),
]
LAYOUT_RULES = [
    ("studio", [], ["studio", "студ"]),
    ("free_layout", [], ["free layout", "свобод"]),
    ("penthouse", [], ["пентхаус", "penthouse"]),
    ("multi_level", [], ["многоуров"]),
    ("small_family", [], ["малосем"]),
    ("adjacent_separate", [], ["смежно", "см-раз", "см раз", "сможно"]),
    ("adjacent", [], ["смеж"]),
    ("separate", ["separate"], ["раздел", "раздель", "алоҳида", "alohida"]),
    ("adjacent", [], ["adjacent"]),
]
# Bathroom values have their dots removed before these rules apply.
BATHROOM_RULES = [
    ("2+ bathrooms", ["2", "3", "4", "2 та"], ["2+", "2 сан", "2 та", "3 сан", "4 сан"]),
    ("separate", [], ["separate", "раздель", "раздел", "алоҳида", "alohida"]),
    ("combined", [], ["combined", "совмещ", "совмеш", "совмещение"]),
]
RENOVATION_RULES = [
    ("needs_renovation", ["йок", "йўқ", "yo'q", "yoq", "yuq", "yo‘q", "нет", "none", "no"], []),
    ("needs_renovation", [], ["без ремонта", "требуется ремонт", "needs renovation", "ремонт керак"]),
    ("shell_and_core", [], ["shell", "core", "коробка", "чернов"]),
    ("pre_finished", [], ["pre-finished", "white box", "предчист"]),
    ("designer_renovation", [], ["designer", "дизайнер", "авторск", "haytec"]),
    ("euro_renovation", [], ["euro", "евро", "люкс", "lux", "современ", "комфорт"]),
    (
        "average_condition",
        ["есть"],
        ["average", "сред", "хорош", "яхши", "чистый", "космет", "как на фото", "с ремонтом"],
    ),
]
CATEGORY_RULES = {
    "building_type": BUILDING_TYPE_RULES,
    "layout": LAYOUT_RULES,
    "bathroom": BATHROOM_RULES,
    "renovation": RENOVATION_RULES,
}

# Nearby-list spellings of the metro, matched after lower-casing.
METRO_ALIASES = {"метро": "Metro", "metro": "Metro"}
# Words whose presence in description or URL marks a metro mention.
METRO_WORDS = ["metro", "метро"]

# ---- page extraction ------------------------------------------------------------

# Site A attribute labels (page label or embedded-state param key) -> field.
SITE_A_LABELS = {
    "Тип жилья": "housing_type",
    "Тип объявителя": "seller_type",
    "Тип продавца": "seller_type",
    "Количество комнат": "rooms",
    "Жилая площадь": "living_area_m2",
    "Общая площадь": "total_area_m2",
    "Площадь кухни": "kitchen_area_m2",
    "Этаж": "floor",
    "Этажность дома": "total_floors",
    "Тип строения": "building_type",
    "Планировка": "layout",
    "Год постройки/сдачи": "build_year",
    "Год постройки": "build_year",
    "Year built": "build_year",
    "Год сдачи": "build_year",
    "Высота потолков": "ceiling_height",
    "Ceiling height": "ceiling_height",
    "Санузел": "bathroom",
    "Меблирована": "furnished",
    "Ремонт": "renovation",
    "Комиссионные": "commission",
}
# Site B fact-row labels -> field.
SITE_B_LABELS = {
    "Maydoni": "total_area_m2",
    "Qavatlar soni": "total_floors",
    "Kvartira qavati": "floor",
    "Xonalar soni": "rooms",
    "Ta'mir": "renovation",
    "Nimadan qurilgan": "building_type",
}

# Flag words: furnished is 1 only for a yes-word, commission is 0 only for a no-word.
FURNISHED_YES = ["да", "yes", "есть", "мебелирована"]
COMMISSION_NO = ["нет", "no", "без комиссии", "0"]

# Site A exact translations of lower-cased category values into English.
SITE_A_TRANSLATIONS = {
    "housing_type": {"новостройки": "new building", "вторичный рынок": "resale", "вторичное": "resale"},
    "seller_type": {"частное лицо": "private", "бизнес": "business"},
    "building_type": {"кирпичный": "brick", "панельный": "panel", "монолитный": "monolith", "блочный": "block"},
    "layout": {"раздельная": "separate", "смежная": "adjacent", "свободная": "free layout", "студия": "studio"},
    "bathroom": {
        "раздельный": "separate",
        "раздельная": "separate",
        "совмещенный": "combined",
        "совмещённый": "combined",
        "2 санузла и более": "2+ bathrooms",
    },
    "renovation": {
        "евроремонт": "euro renovation",
        "авторский проект": "designer renovation",
        "средний": "average condition",
        "требует ремонта": "needs renovation",
        "черновая отделка": "shell and core",
        "предчистовая отделка": "pre-finished",
    },
}
# Site B exact translations.
SITE_B_TRANSLATIONS = {
    "renovation": {
        "a'lo": "excellent",
        "alo": "excellent",
        "yaxshi": "good",
        "o'rtacha": "average condition",
        "ta'mirtalab": "needs renovation",
    },
    "building_type": {"g'isht": "brick", "gisht": "brick", "panel": "panel", "monolit": "monolith", "blok": "block"},
}

# Seller keywords on site A pages, tried in this order.
SELLER_KEYWORDS = [
    ("пользователь", "private"),
    ("частное лицо", "private"),
    ("бизнес", "business"),
    ("агент", "business"),
    ("агентство", "business"),
]

# Tag substring rules (lower-cased item contains key -> tag), first match wins.
SITE_A_AMENITY_RULES = [
    ("интернет", "Internet"),
    ("телефон", "Telephone"),
    ("холодильник", "Refrigerator"),
    ("телевизор", "TV"),
    ("кондиционер", "Air Conditioning"),
    ("кабельное", "Cable TV"),
    ("стиральная", "Washing Machine"),
    ("кухня", "Kitchen"),
    ("балкон", "Balcony"),
]
SITE_A_NEARBY_RULES = [
    ("больница", "Hospital"),
    ("поликлиника", "Clinic"),
    ("школа", "School"),
    ("детская площадка", "Playground"),
    ("детский сад", "Kindergarten"),
    ("остановка", "Bus Stop"),
    ("остановки", "Bus Stop"),
    ("парк", "Park"),
    ("зелёная зона", "Green Area"),
    ("зеленая зона", "Green Area"),
    ("развлекательные", "Entertainment"),
    ("ресторан", "Restaurant"),
    ("кафе", "Cafe"),
    ("стоянка", "Parking"),
    ("парковка", "Parking"),
    ("супермаркет", "Supermarket"),
    ("магазин", "Shops"),
]
SITE_B_AMENITY_RULES = [
    ("oshxona", "Kitchen"),
    ("muzlatgich", "Refrigerator"),
    ("kir yuvish mashinasi", "Washing Machine"),
    ("gaz plita", "Gas Stove"),
    ("konditsioner", "Air Conditioning"),
    ("wi-fi", "Internet"),
    ("wifi", "Internet"),
]
SITE_B_NEARBY_RULES = [
    ("maktab", "School"),
    ("bog'cha", "Kindergarten"),
    ("do'kon", "Shops"),
    ("bekatlar", "Bus Stop"),
    ("bekat", "Bus Stop"),
    ("bozor", "Market"),
    ("masjid", "Mosque"),
    ("shifoxona", "Hospital"),
    ("choyxona", "Cafe"),
]
# Headings that introduce the tag lists on each site.
SITE_A_AMENITY_HEADING = "В квартире есть:"
SITE_A_NEARBY_HEADING = "Рядом есть:"
SITE_B_AMENITY_HEADING = "Sharoitlari"
SITE_B_NEARBY_HEADING = "Yaqin manzillar"

# Site B region and district spellings (lower-cased, spaces collapsed) -> names.
SITE_B_REGIONS = {
    "toshkent viloyati": "Tashkent Region",
    "toshkent shaxri": "Tashkent City",
    "toshkent shahri": "Tashkent City",
    "xorazm viloyati": "Khorezm Region",
}
SITE_B_DISTRICTS = {
    "toshkent tumani": "Tashkent District",
    "uchtepa tumani": "Uchtepa District",
    "mirzo ulug'bek tumani": "Mirzo-Ulugbek District",
    "mirzo-ulug'bek tumani": "Mirzo-Ulugbek District",
    "yashnobod tumani": "Yashnabad District",
    "shayxontohur tumani": "Shaykhantakhur District",
    "sergeli tumani": "Sergeli District",
    "yunusobod tumani": "Yunusabad District",
    "urganch tumani": "Urganch District",
}
# Uzbek month names of site B's visible dates.
SITE_B_MONTHS = {
    "yanvar": 1, "fevral": 2, "mart": 3, "aprel": 4, "may": 5, "iyun": 6, "iyul": 7,
    "avgust": 8, "sentabr": 9, "sentyabr": 9, "oktabr": 10, "noyabr": 11, "dekabr": 12,
}

# Site A place names: breadcrumb words that are not places.
BREADCRUMB_SKIP = [
    "главная", "недвижимость", "квартиры", "квартира",
    "дома", "продажа", "аренда", "uzbekistan", "olx",
    "o'z", "oz", "o‘z", "o`z", "узбекистан",
]
# Site A first-level regions, lower-cased.
SITE_A_REGIONS = [
    "tashkent region", "tashkent city", "andijan region", "bukhara region",
    "fergana region", "jizzakh region", "khorezm region", "namangan region",
    "navoiy region", "kashkadarya region", "samarkand region", "sirdaryo region",
    "surxondaryo region", "republic of karakalpakstan",
]
# Site A place aliases (lower-cased, apostrophes folded) -> names.
SITE_A_PLACE_ALIASES = {
    "toshkent": "Tashkent City",
    "tashkent": "Tashkent City",
    "город ташкент": "Tashkent City",
    "ташкент": "Tashkent City",
    "ташкентская область": "Tashkent Region",
    "toshkent viloyati": "Tashkent Region",
    "andijon": "Andijan Region",
    "андижанская область": "Andijan Region",
    "buxoro": "Bukhara Region",
    "бухарская область": "Bukhara Region",
    "farg'ona": "Fergana Region",
    "fergana": "Fergana Region",
    "ферганская область": "Fergana Region",
    "jizzax": "Jizzakh Region",
    "джизакская область": "Jizzakh Region",
    "xorazm": "Khorezm Region",
    "хорезмская область": "Khorezm Region",
    "namangan": "Namangan Region",
    "наманганская область": "Namangan Region",
    "navoiy": "Navoiy Region",
    "навоийская область": "Navoiy Region",
    "навойская область": "Navoiy Region",
    "qashqadaryo": "Kashkadarya Region",
    "кашкадарьинская область": "Kashkadarya Region",
    "samarqand": "Samarkand Region",
    "самаркандская область": "Samarkand Region",
    "sirdaryo": "Sirdaryo Region",
    "сырдарьинская область": "Sirdaryo Region",
    "surxondaryo": "Surxondaryo Region",
    "сурхандарьинская область": "Surxondaryo Region",
    "qoraqalpog'iston": "Republic of Karakalpakstan",
    "каракалпакстан": "Republic of Karakalpakstan",
    "мирзо-улугбекский район": "Mirzo-Ulugbek District",
    "мирабадский район": "Mirabad District",
    "яккасарайский район": "Yakkasaray District",
    "юнусабадский район": "Yunusabad District",
    "шайхантахурский район": "Shaykhantakhur District",
    "чиланзарский район": "Chilanzar District",
    "яшнабадский район": "Yashnabad District",
    "сергелийский район": "Sergeli District",
    "учтепинский район": "Uchtepa District",
    "навои": "Navoiy",
    "бухара": "Bukhara",
    "самарканд": "Samarkand",
}
