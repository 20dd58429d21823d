import json

from chatpulse.plans import chat
from tests import brute
from tests.conftest import same_rows


def test_chat_decode_matches_row_by_row_decoding(spark, root):
    same_rows(chat.chat_decode(spark, root), brute.facts(root))


def test_record_dedup_keeps_each_position_once(spark, root):
    df = chat.chat_record_dedup(spark, root)
    positions = {(r["partition"], r["offset"]) for r in brute.rows(root, "chat_topic")}
    assert df.count() == len(positions)
    assert df.select("partition", "offset").distinct().count() == len(positions)


def test_bad_records_and_reasons(spark, root):
    same_rows(chat.chat_bad_records(spark, root), brute.bad_records(root))


def test_late_records(spark, root):
    same_rows(chat.late_chat_records(spark, root), brute.late_records(root))


def test_chat_commands_exact_match(spark, root):
    want = [f for f in brute.facts(root) if f["message"] == "!join"]
    same_rows(chat.chat_commands(spark, root), want,
              ["partition", "offset", "ts", "channel", "username", "message"])


def test_irc_messages(spark, root):
    same_rows(chat.irc_messages(spark, root), brute.irc_messages(root))


def test_irc_line_kinds(spark, root):
    want = [{"seq": r["seq"], "ts": r["ts"], "kind": brute.line_kind(r["line"])}
            for r in brute.rows(root, "chat_log")]
    df = chat.irc_line_kinds(spark, root)
    same_rows(df, want)
    assert (df.where("kind = 'message'").count()
            == chat.irc_messages(spark, root).count())


def test_payload_encode_round_trips(spark, root):
    encoded = {r["seq"]: json.loads(bytes(r["value"]).decode("utf-8"))
               for r in chat.chat_payload_encode(spark, root).collect()}
    for m in brute.irc_messages(root):
        obj = encoded[m["seq"]]
        assert set(obj) == {"channel", "username", "message"}
        assert (obj["channel"], obj["username"], obj["message"]) == (
            m["channel"], m["username"], m["message"])
