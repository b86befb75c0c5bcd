"""The default place-name lists and the rule table built from them.

A location is resolved by the first rule that matches it, in priority order.
The lists below are the default gazetteer.  Their spelling and their order
decide results, so they are kept verbatim, including entries that are
geographically wrong or damaged (see README, "Known quirks of the default
rules").

Tiers, from highest precedence to lowest:

* ``M1``  suffix   last comma-separated token equals a US postal code or state
* ``M2``  contains a country name; earlier list entries win
* ``M3``  contains a US state name or US city alias
* ``M4``  contains an Indian city or state
* ``M5``  contains a UK place or abbreviation
* ``M6``  contains a Russian place
* ``M7``  contains an Australian place
* ``M8``  contains a Pakistani city
* ``M9``  contains a Mexican place
* ``M10`` contains ``serbia``
* ``M11`` contains ``korea``

M10 outranks M11: a text holding both words is labelled Serbia.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Country and territory names (M2).  Each entry is its own label.
COUNTRIES = (
    "Afghanistan", "Albania", "Algeria", "American Samoa", "Andorra",
    "Angola", "Anguilla", "Antarctica", "Antigua and Barbuda", "Argentina", "Armenia", "Aruba", "Australia",
    "Austria", "Azerbaijan", "Bahamas", "Bahrain", "Bangladesh", "Barbados", "Belarus", "Belgium", "Belize",
    "Benin", "Bermuda", "Bhutan", "Bolivia", "Bosnia and Herzegowina", "Botswana", "Bouvet Island",
    "Brazil", "British Indian Ocean Territory", "Brunei Darussalam", "Bulgaria", "Burkina Faso", "Burundi",
    "Cambodia", "Cameroon", "Canada", "Cape Verde", "Cayman Islands", "Central African Republic", "Chad",
    "Chile", "China", "Christmas Island", "Cocos (Keeling) Islands", "Colombia", "Comoros", "Congo",
    "Congo, the Democratic Republic of the", "Cook Islands", "Costa Rica", "Cote d'Ivoire",
    "Croatia (Hrvatska)", "Cuba", "Cyprus", "Czech Republic", "Denmark", "Djibouti", "Dominica",
    "Dominican Republic", "East Timor", "Ecuador", "Egypt", "El Salvador", "Equatorial Guinea", "Eritrea",
    "Estonia", "Ethiopia", "Falkland Islands (Malvinas)", "Faroe Islands", "Fiji", "Finland", "France",
    "France Metropolitan", "French Guiana", "French Polynesia", "French Southern Territories", "Gabon",
    "Gambia", "Georgia", "Germany", "Ghana", "Gibraltar", "Greece", "Greenland", "Grenada", "Guadeloupe",
    "Guam", "Guatemala", "Guinea", "Guinea-Bissau", "Guyana", "Haiti", "Heard and Mc Donald Islands",
    "Holy See (Vatican City State)", "Honduras", "Hong Kong", "Hungary", "Iceland", "India", "Indonesia",
    "Iran (Islamic Republic of)", "Iran", "Iraq", "Ireland", "Israel", "Italy", "Jamaica", "Japan", "Jordan",
    "Kazakhstan", "Kenya", "Kiribati", "Korea, Democratic People's Republic of", "South Korea", "Korea, Republic of",
    "Kuwait", "Kyrgyzstan", "Lao, People's Democratic Republic", "Latvia", "Lebanon", "Lesotho", "Liberia",
    "Libya", "Liechtenstein", "Lithuania", "Luxembourg", "Macau",
    "Macedonia, The Former Yugoslav Republic of", "Madagascar", "Malawi", "Malaysia", "Maldives", "Mali",
    "Malta", "Marshall Islands", "Martinique", "Mauritania", "Mauritius", "Mayotte", "Mexico", "Micronesia",
    "Federated States of", "Moldova, Republic of", "Monaco", "Mongolia", "Montserrat", "Morocco",
    "Mozambique", "Myanmar", "Namibia", "Nauru", "Nepal", "Netherlands", "Netherlands Antilles",
    "New Caledonia", "New Zealand", "Nicaragua", "Niger", "Nigeria", "Niue", "Norfolk Island",
    "Northern Mariana Islands", "Norway", "Oman", "Pakistan", "Palau", "Panama", "Papua New Guinea",
    "Paraguay", "Peru", "Philippines", "Pitcairn", "Poland", "Portugal", "Puerto Rico", "Qatar", "Reunion",
    "Romania", "Russian Federation", "Rwanda", "Saint Kitts and Nevis", "Saint Lucia",
    "Saint Vincent and the Grenadines", "Samoa", "San Marino", "Sao Tome and Principe", "Saudi Arabia",
    "Senegal", "Seychelles", "Sierra Leone", "Singapore", "Slovakia", "Slovenia",
    "Solomon Islands", "Somalia", "South Africa", "South Georgia and the South Sandwich Islands", "Spain",
    "Sri Lanka", "St. Helena", "St. Pierre and Miquelon", "Sudan", "Suriname",
    "Svalbard and Jan Mayen Islands", "Swaziland", "Sweden", "Switzerland", "Syria",
    "Taiwan", "Tajikistan", "Tanzania, United Republic of", "Thailand", "Togo",
    "Tokelau", "Tonga", "Trinidad and Tobago", "Tunisia", "Turkey", "Turkmenistan",
    "Turks and Caicos Islands", "Tuvalu", "Uganda", "Ukraine", "United Arab Emirates", "United Kingdom",
    "United States", "United States Minor Outlying Islands", "Uruguay", "Uzbekistan", "Vanuatu",
    "Venezuela", "Vietnam", "Virgin Islands (British)", "Virgin Islands (U.S.)",
    "Wallis and Futuna Islands", "Western Sahara", "Yemen", "Yugoslavia", "Zambia", "Zimbabwe",
)

# US postal codes, then US state names (M1), compared case-sensitively with
# the last comma-separated token.
US_SUFFIXES = (
    "AL", "AK", "AS", "AZ", "AR", "CA", "CO", "CT", "DE", "DC", "FM", "FL", "GA", "GU", "HI", "ID", "IL", "IN",
    "IA", "KS", "KY", "LA", "ME", "MH", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM",
    "NY", "NC", "ND", "MP", "OH", "OK", "OR", "PW", "PA", "PR", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VI",
    "VA", "WA", "WV", "WI", "WY", "AE", "AA", "AP",
    "California", "Alabama", "Arkansas", "Arizona", "Alaska", "Colorado", "Connecticut", "Delaware", "Florida",
    "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky", "Louisiana", "Maine",
    "Maryland", "Massachusetts", "Michigan", "Minnesota", "Mississippi", "Missouri", "Montana", "Nebraska",
    "Nevada", "New Hampshire", "New Jersey", "New Mexico", "New York", "North Carolina", "North Dakota", "Ohio",
    "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina", "South Dakota", "Tennessee", "Texas",
    "Utah", "Vermont", "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
)

# US state names, then US city and region aliases (M3).
US_PLACES = (
    "California", "Alabama", "Arkansas", "Arizona", "Alaska", "Colorado", "Connecticut", "Delaware", "Florida",
    "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky", "Louisiana", "Maine",
    "Maryland", "Massachusetts", "Michigan", "Minnesota", "Mississippi", "Missouri", "Montana", "Nebraska",
    "Nevada", "New Hampshire", "New Jersey", "New Mexico", "New York", "North Carolina", "North Dakota", "Ohio",
    "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina", "South Dakota", "Tennessee", "Texas",
    "Utah", "Vermont", "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
    "NYC", "San Francisco", "Chicago", "Seattle", "San Diego", "Virgin islands", "Boston", "Dallas", "America",
)

# Indian cities and states (M4).
INDIA_PLACES = (
    "New Delhi", "Delhi", "Bangalore", "Madhya Pradesh", "Bengaluru", "India", "Faridabad", "Panaji", "Goa",
    "Hyderabad", "Ahmedabad", "Mumbai", "kerala", "Pune", "chennai", "Lucknow", "Jaipur",
)

# UK places and abbreviations (M5).
UK_PLACES = ("London", "UK", "Manchester", "Bristol", "England", "U.K.", "Wales")

# Russian places (M6).
RUSSIA_PLACES = ("Russia", "Moscow")

# Australian places (M7).  "AU" matches inside words such as "Austin".
AUSTRALIA_PLACES = ("Queensland", "AU", "Melbourne")

# Pakistani cities (M8).
PAKISTAN_PLACES = ("Karachi", "Lahore", "Islamabad")

# Mexican places (M9).  The second entry is "México" as it reads when its
# UTF-8 bytes are decoded as Thai (windows-874): M, THO THAHAN, CHO CHING, xico.
MEXICO_PLACES = ("Guadalajara", "Mรฉxico")

# Tiers in precedence order: (tier, kind, terms, label).  A label of None
# means each term is its own label.
DEFAULT_TIERS = (
    ("M1", "suffix", US_SUFFIXES, "United States"),
    ("M2", "contains", COUNTRIES, None),
    ("M3", "contains", US_PLACES, "United States"),
    ("M4", "contains", INDIA_PLACES, "India"),
    ("M5", "contains", UK_PLACES, "United Kingdom"),
    ("M6", "contains", RUSSIA_PLACES, "Russian Federation"),
    ("M7", "contains", AUSTRALIA_PLACES, "Australia"),
    ("M8", "contains", PAKISTAN_PLACES, "Pakistan"),
    ("M9", "contains", MEXICO_PLACES, "Mexico"),
    ("M10", "contains", ("serbia",), "Serbia"),
    ("M11", "contains", ("korea",), "Korea, Republic of"),
)

TIER_NAMES = tuple(t[0] for t in DEFAULT_TIERS)
NO_TIER = "none"

RULE_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType(), False),
        T.StructField("tier", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("term", T.StringType(), False),
        T.StructField("label", T.StringType(), False),
    ]
)


def default_rule_rows() -> list[tuple[int, str, str, str, str]]:
    """The 449 default rules, numbered 1.. by tier and then by list position."""
    rows = []
    for tier, kind, terms, label in DEFAULT_TIERS:
        for term in terms:
            rows.append((len(rows) + 1, tier, kind, term, label if label is not None else term))
    return rows


def default_rule_table(spark: SparkSession) -> DataFrame:
    """The default rules as a DataFrame: priority, tier, kind, term, label."""
    return spark.createDataFrame(default_rule_rows(), RULE_SCHEMA)
