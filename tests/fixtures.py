"""Hand-made log lines with hand-worked expected results."""

P = "h - - [01/Jul/1995:00:00:01 -0400]"

# (line, kept?, expected fields when kept)
EDGE_LINES = [
    (f'{P} "GET /a HTTP/1.0" 200 100', True, {"client_id": "-", "protocol": "HTTP/1.0", "hour": 0, "content_size": 100}),
    (f'{P} "GET /a HTTP/1.0" 304 -', True, {"content_size": 0}),
    (f'{P} "GET /a" 200 1', True, {"endpoint": "/a", "protocol": ""}),
    (f'{P} "GET /a  HTTP/1.0 " 200 1', True, {"endpoint": "/a", "protocol": "HTTP/1.0"}),
    (f'{P} "GET /a b" 200 1', True, {"endpoint": "/a", "protocol": "b"}),
    (f'{P} "get /A?x="y" HTTP/1.0" 200 1', True, {"method": "get", "endpoint": '/A?x="y"'}),
    (f'{P} "GET /a HTTP/1.0" 007 -5', True, {"response_code": 7, "content_size": -5}),
    (f'{P} "GET /a HTTP/1.0" 200 +7', True, {"content_size": 7}),
    ('h - - [31/Feb/1995:25:61:61 -0400] "GET /a" 200 1', True, {"day": 31, "month": 2, "hour": 25, "second": 61}),
    ('h - - [01/Jul/1995:23:59:59 -1200] "GET /a" 200 1', True, {"day": 1, "hour": 23}),
    ('h - - [01/Dec/0095:00:00:01 +0000] "GET /a" 200 1', True, {"year": 95, "month": 12}),
    ('h - - [01_Jul_1995_07_00_01999 +0000] "GET /a" 200 1', True, {"hour": 7, "second": 1}),
    ("", False, None),
    (f'{P} "GET /a HTTP/1.0" 200 1 "-" "agent"', False, None),
    (f'{P} "GET /a HTTP/1.0" 200 1 ', False, None),
    (f'{P} "GET /a b HTTP/1.0" 200 1', False, None),
    (f'{P} "-" 408 -', False, None),
    (f'{P} "GET  /a HTTP/1.0" 200 1', False, None),
    ('h - - [01/Jul/1995:00:00:01] "GET /a" 200 1', False, None),
    (f'{P} "GET /a HTTP/1.0" 20 1', False, None),
    (f'{P} "GET /a HTTP/1.0" 200 abc', False, None),
    (f'{P} "GET /a HTTP/1.0" 200 1.5', False, None),
    (f'{P} "GET /a HTTP/1.0" 200 9223372036854775808', False, None),
    ('h - - [01/jul/1995:00:00:01 -0400] "GET /a" 200 1', False, None),
    ('h - - [1/Jul/1995:00:00:01 -0400] "GET /a" 200 1', False, None),
    (f'{P} "GET /a HTTP/1.0" 200 1\r', False, None),
]

GOLDEN_LOG = [
    'a.example - - [01/Jul/1995:00:00:01 -0400] "GET /index.html HTTP/1.0" 200 1000',
    'a.example - - [01/Jul/1995:00:10:00 -0400] "GET /logo.gif HTTP/1.0" 304 -',
    'a.example - - [01/Jul/1995:09:00:00 -0400] "GET /gone HTTP/1.0" 404 -',
    'b.example - - [01/Jul/1995:09:30:00 -0400] "GET /gone HTTP/1.0" 404 20',
    'b.example id7 u1 [01/Jul/1995:23:59:59 -0400] "GET /index.html" 200 1000',
    "not a log line",
    'a.example - - [02/Jul/1995:02:00:00 -0400] "GET /old HTTP/1.0" 404 20',
    'c.example - - [02/Jul/1995:10:00:00 -0400] "GET /gone HTTP/1.0" 404 20',
    'c.example - - [02/Jul/1995:10:05:00 -0400] "POST /form HTTP/1.0" 500 9',
    'b.example - - [02/Jul/1995:11:00:00 -0400] "GET /index.html HTTP/1.0" 200 1000',
    'c.example - - [02/Jul/1995:12:00:00 -0400] "GET /index.html HTTP/1.0" 200 1000 "-" "agent"',
    'c.example - - [04/Jul/1995:00:00:00 +0900] "GET /logo.gif HTTP/1.0" 302 40',
]
