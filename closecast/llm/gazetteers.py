"""Gazetteers for PII detection. Entries are lowercase, except for street types."""

# Common given names and surnames of English, German, French and Spanish speakers.
GIVEN_NAMES = """
    alice amanda andrew anna anthony barbara betty bob brian carol charles christopher daniel david donald dorothy
    edward elizabeth emily emma george helen james jane jennifer jessica john joseph karen kevin laura linda lisa
    margaret mark mary matthew michael nancy olivia patricia paul peter richard robert sandra sarah steven susan
    thomas william andreas hans jürgen klaus monika petra sabine stefan ursula wolfgang camille catherine françois
    isabelle jacques jean marie nathalie philippe pierre antonio carlos carmen francisco javier josé juan lucía maría
    """.split()
SURNAMES = """
    adams allen anderson baker brown clark davis doe harris jackson johnson jones king lee lewis martin miller moore
    nguyen robinson smith taylor thompson walker white williams wilson wright young becker fischer hoffmann meyer
    müller schmidt schneider schulz wagner weber bernard dubois dupont durand laurent lefebvre leroy moreau fernández
    garcia garcía gonzález hernández lópez martínez pérez rodríguez sánchez
    """.split()

# Words that mark a capitalised phrase as a non-person entity, such as an organisation or location.
NON_PERSON_ENTITY_WORDS = """
    agreement association avenue bank city college commons company corporation county department foundation group
    hospital inc institute island library licence license limited museum park public river road school software
    states street university
    """.split()

# Capitalised words, such as titles and salutations, that precede a name but are not part of it.
NAME_PREFIXES = """
    author call contact dear dr frau hello herr hi madame miss monsieur mr mrs ms patient prof regards señor señora
    signed sincerely thanks
    """.split()

# Stop words that can appear in place of a name: function words and generic forms of address.
NAME_STOP_WORDS = """
    all and colleague colleagues customer customers everyone for friend friends madam manager member members of our
    reader readers service services sir support team the there this us user users valued world your
    """.split()

# Suffixes of abstract nouns, and of surnames in many languages.
NOUN_SUFFIXES = "tion tions sion ment ments ness ology ship ware ity ities".split()
SURNAME_SUFFIXES = "son sen ez ski ska ov ova enko escu ini elli mann stein berg ić oğlu poulos".split()

# Common top-level domains, and role-based mailboxes that do not belong to an individual.
TOP_LEVEL_DOMAINS = "com org net edu gov info io co uk de fr es it nl ch at ca au us eu jp cn br in mx".split()
ROLE_MAILBOXES = "abuse admin contact help info no-reply noreply office postmaster sales support webmaster".split()

# Card number prefixes for Visa, Mastercard, American Express, Diners Club, JCB and Discover.
CARD_PREFIXES = "4 51 52 53 54 55 34 37 36 38 35 6011 65".split()

# Calling codes of large countries, and codes of countries that use IBANs.
CALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 62 81 82 86 90 91".split()
)
IBAN_COUNTRIES = "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se".split()

# Prefixes of private, local and documentation IP ranges, which do not identify a person.
RESERVED_NETWORKS = (
    "0. 10. 127. 169.254. 172.16. 192.0.2. 192.168. 198.51.100. 203.0.113. 255.".split()
)

STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Way".split()
)
