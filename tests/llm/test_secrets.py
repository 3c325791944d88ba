import hashlib

from funnelkit.llm.secrets import find_secrets, guess_cost, scan_secrets

# All credentials here are made up for the tests.
KEY, HEX = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2


def kinds(text):
    return [(kind, text[start:end]) for start, kind, end in find_secrets(text)[0]]


def test_base_patterns():
    assert kinds('my PassWord" : "hunter22x", ok') == [(0, 'PassWord" : "hunter22x')]
    assert kinds("token=abc") == [] and kinds("ſecret=abcdefgh") == []
    assert kinds("secret=token:abcdefgh") == []  # the short value is consumed with its match
    assert kinds(f"x{KEY}- AKIAQQQ") == [(1, KEY)]
    assert kinds(f"é{HEX}g") == [(2, HEX)]
    assert kinds(f"api_key={HEX}") == [(0, f"api_key={HEX}"), (2, HEX)]


def test_guess_cost_orders_values():
    easy = ["password", "qwertyuiop", "aaaaaaaaaaaa", "19840512", "Summer2019"]
    assert all(guess_cost(x) < 8 for x in easy)
    assert guess_cost("g7#Kq9!zLw2p") > 15 and guess_cost("") == 0
    assert guess_cost("x9" * 50_000) > 1e4  # linear in the length


def test_costly_values_in_other_contexts():
    assert kinds("pwd: g7#Kq9!zLw2p") == [(3, "pwd: g7#Kq9!zLw2p")]
    assert kinds("pwd: password1") == [] and kinds("pass: qwertyuiop") == []


def test_names_with_prefix_and_bearer_values():
    value = "g7#Kq9!zLw2p"
    for name in ("DB_PASS=", "MYSQL_PWD=", "aws_secret_access_key = ", "spring.mail.pass: ", "X-Api-Key: ", "Authorization: Bearer ", "auth: Bearer ", "bearer "):
        assert [text.endswith(value) for kind, text in kinds(f"a {name}{value} b") if kind == 3] == [True], name
    assert kinds("compass=" + value) == [] and kinds("the bearer instruments: none") == []
    assert kinds("auth: Bearer abc") == []


def test_every_document_gives_a_row(spark):
    rows = [(1, f"api_key={HEX}"), (2, None), (3, ""), (3, ""), (None, KEY), (4, "word " * 200_000 + KEY)]
    found = {(r.doc_id, r.n_access): r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1, 0].spans == "assign:0:40,hex:8:40"
    assert found[1, 0].base_sha256 == hashlib.sha256(b"assign:0:40,hex:8:40").hexdigest()
    assert found[2, 0].base_sha256 == hashlib.sha256(b"").hexdigest() and found[4, 1].spans == "access:1000000:1000020"
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string, spans int")).count() == 0


def test_words_of_the_documents_are_no_secrets(spark):
    texts = ["Registration is required."] * 12 + ["auth: required", "auth: gkqzvwpl"]
    rows = scan_secrets(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_value for r in rows if r.n_value} == {13: 1}


def test_a_secret_in_many_documents_stays_one(spark):
    texts = ["pwd: gkqzvwpl"] * 12 + ["Authorization: Bearer gkqzvwpl", "DB_PASS='gkqzvwpl'"] * 6
    rows = scan_secrets(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [r.n_value for r in rows] == [1] * 24
