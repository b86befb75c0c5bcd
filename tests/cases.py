"""Hand-traced location cases: (location, expected result, winning tier).

Inputs are made up for the tests.  ``dropped`` means the row is removed
before matching; ``none`` means no rule matches and the text passes through.
"""

GOLDEN = [
    (None, None, "dropped"),
    ("", None, "dropped"),
    (" ", " ", "none"),
    ("Austin, TX", "United States", "M1"),
    ("Santa Fe, New Mexico", "United States", "M1"),
    ("Reno, NV,,", "United States", "M1"),
    ("Reno,\tNV\n", "United States", "M1"),
    ("TX,", "United States", "M1"),
    ("Berlin, DE", "United States", "M1"),
    ("Bangalore, IN", "United States", "M1"),
    ("Tbilisi, Georgia", "United States", "M1"),
    ("Reno, NV, ", "Reno, NV, ", "none"),
    ("Reno, NV", "Reno, NV", "none"),
    ("Portland, or", "Portland, or", "none"),
    ("CA", "CA", "none"),
    ("Reno, NV, USA", "Reno, NV, USA", "none"),
    ("Paris, FRANCE", "France", "M2"),
    ("Germany / Canada", "Canada", "M2"),
    ("Hyderabad, Pakistan", "Pakistan", "M2"),
    ("Bucharest, Romania", "Oman", "M2"),
    ("Lagos, Nigeria", "Niger", "M2"),
    ("Somalia", "Mali", "M2"),
    ("Equatorial Guinea", "Equatorial Guinea", "M2"),
    ("Indiana", "India", "M2"),
    ("New Mexico, United States", "Mexico", "M2"),
    ("Atlanta Georgia", "Georgia", "M2"),
    ("Kyiv, Ukraine", "Ukraine", "M2"),
    ("Seoul, South Korea", "South Korea", "M2"),
    ("cote d'ivoire", "Cote d'Ivoire", "M2"),
    ("Split, Croatia (Hrvatska)", "Croatia (Hrvatska)", "M2"),
    ("Federated States of Mind", "Federated States of", "M2"),
    ("Austin, texas", "United States", "M3"),
    ("nyc", "United States", "M3"),
    ("South America", "United States", "M3"),
    ("Mumbai / Seattle", "United States", "M3"),
    ("Chennai", "India", "M4"),
    ("London / Pune", "India", "M4"),
    ("Leeds, U.K.", "United Kingdom", "M5"),
    ("Milwaukee", "United Kingdom", "M5"),
    ("Sydney, New South Wales", "United Kingdom", "M5"),
    ("Moscow / London", "United Kingdom", "M5"),
    ("Kazan, Russia", "Russian Federation", "M6"),
    ("Melbourne / Moscow", "Russian Federation", "M6"),
    ("Melbourne", "Australia", "M7"),
    ("Austin", "Australia", "M7"),
    ("Sao Paulo", "Australia", "M7"),
    ("Lahore / Queensland", "Australia", "M7"),
    ("karachi", "Pakistan", "M8"),
    ("Guadalajara / Lahore", "Pakistan", "M8"),
    ("Serbia / Guadalajara", "Mexico", "M9"),
    ("Mรฉxico", "Mexico", "M9"),
    ("Belgrade, Serbia", "Serbia", "M10"),
    ("Korea / Serbia", "Serbia", "M10"),
    ("Seoul, Korea", "Korea, Republic of", "M11"),
    ("North Korea", "Korea, Republic of", "M11"),
    ("México", "México", "none"),
    ("Zagreb, Croatia", "Zagreb, Croatia", "none"),
    ("Earth", "Earth", "none"),
    ("earth", "earth", "none"),
    (" Earth ", " Earth ", "none"),
    (",,", ",,", "none"),
]
