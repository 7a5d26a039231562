"""Small invented export files with known results.

All rows are made up for the tests.  ``\\t`` marks a tab in the expected
report text.
"""

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# Clean input: a two-line invoice, a return, a missing customer, a zero price,
# a price over 1,000 and byte order (USA before United Kingdom).
CLEAN = [
    HEADER,
    "100001,A1,BLUE MUG,6,1/4/2011 8:26,2.50,501,United Kingdom",
    "100001,A2,TEA TRAY,2,1/4/2011 8:26,4.00,501,United Kingdom",
    "C100002,A1,BLUE MUG,-1,1/5/2011 9:41,2.50,501,United Kingdom",
    "100003,B7,DESK LAMP,100,1/6/2011 10:03,1.00,,France",
    "100004,B8,OAK CHEST,1,1/6/2011 11:15,1234.50,502,France",
    "100005,C3,GIFT TAG,12,1/7/2011 14:30,0,503,USA",
]
CLEAN_COUNTS = ["France\t2", "USA\t1", "United Kingdom\t3"]
CLEAN_STATS = [
    "France\tMin: 1.00, Max: 1234.50, Avg: 617.75",
    "USA\tMin: 0.00, Max: 0.00, Avg: 0.00",
    "United Kingdom\tMin: 2.50, Max: 4.00, Avg: 3.00",
]

# Dirty input: padding, extra fields, bad and special prices, quoted commas
# that shift fields, blank countries, a short line, an empty line and a
# repeated header.
DIRTY = [
    HEADER,
    "1,A,PLAIN,1,1/4/2011 8:26,2.00,501,France",
    "2,A,PADDED,1,1/4/2011 8:26, 4.00 ,501,\t France",
    "3,A,EXTRA FIELD,1,1/4/2011 8:26,6.00,501,France,x",
    "4,A,NEGATIVE,1,1/4/2011 8:26,-5.00,501,France",
    "5,A,BAD PRICE,1,1/4/2011 8:26,abc,501,France",
    "6,A,NO PRICE,1,1/4/2011 8:26,,501,France",
    "7,A,NOT A NUMBER,1,1/4/2011 8:26,NaN,501,France",
    "8,A,SHORT INF,1,1/4/2011 8:26,inf,501,France",
    "9,A,LOWER CASE,1,1/4/2011 8:26,1e1,501,france",
    '10,A,"MUG, RED",3,1/4/2011 8:26,1.25,777,Spain',
    '11,A,"MUG, RED",3,1/4/2011 8:26,1.25,,Spain',
    '12,A,"MUG, RED, TALL",3,1/4/2011 8:26,1.25,777,Spain',
    "13,A,NO COUNTRY,1,1/4/2011 8:26,abc,501,",
    "14,A,BLANK COUNTRY,1,1/4/2011 8:26,1.00,501, ,x",
    "15,A,SHORT",
    "",
    HEADER,
    "16,A,TIE,1,1/4/2011 8:26,1.005,501,Norway",
]
DIRTY_COUNTS = ["1.25\t1", "777\t1", "France\t8", "Norway\t1", "france\t1"]
DIRTY_STATS = [
    "1.25\tMin: 3.00, Max: 3.00, Avg: 3.00",
    "France\tMin: 2.00, Max: 6.00, Avg: 4.00",
    "Norway\tMin: 1.01, Max: 1.01, Avg: 1.01",
    "france\tMin: 10.00, Max: 10.00, Avg: 10.00",
]
DIRTY_MALFORMED_INVOICES = ["5", "6", "8", "10", "11"]


def priced(country: str, *prices: str) -> list[str]:
    """Lines of one country with the given raw price texts."""
    return [f"{i},A,ITEM,1,1/4/2011 8:26,{p},501,{country}" for i, p in enumerate(prices)]
