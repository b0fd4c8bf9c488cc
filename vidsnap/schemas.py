"""Table schemas and the fixed paths and patterns of the capture formats."""

from __future__ import annotations

from pyspark.sql import types as T

# Where the post object sits in a captured page payload and in an API payload.
DETAIL_SCOPE_PATH = "$.__DEFAULT_SCOPE__['webapp.video-detail']"
PAGE_ITEM_PATH = DETAIL_SCOPE_PATH + ".itemInfo.itemStruct"
API_ITEM_PATH = "$.itemInfo.itemStruct"

# id of the <script> element that carries the post JSON in a fetched page.
REHYDRATION_SCRIPT_ID = "__UNIVERSAL_DATA_FOR_REHYDRATION__"

# Key whose presence in a post object means the post needs a login to view.
LOGIN_GATE_KEY = "serverABVersions"

# Marker text of a bot-check page.
SECURITY_CHECK_TEXT = "Security Check"

# Error texts a media store returns instead of image bytes, tested in this order.
MEDIA_ERROR_MARKERS = ("Bad URL timestamp", "URL signature expired", "Access Denied")

# Unicode White_Space as a Java regex class body: tab to carriage return,
# U+001C-U+001F, U+0085 and the separators (Zs, Zl, Zp).
WS = "\\t-\\r\\x1c-\\x1f\\x85\\p{Z}"

MANIFEST_COLUMNS = ["pos", "job_date", "period", "aweme_id", "share_url", "region",
                    "first_seen_date", "create_time", "rescrape_3d", "rescrape_7d"]

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("pos", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MANIFEST_COLUMNS[1:]]
)

CAPTURE_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("scrape_date", T.StringType()),
    T.StructField("share_url", T.StringType()),
    T.StructField("data", T.StringType()),
])

# The 36 snapshot columns in table order: (name, type).
_S, _D = T.StringType(), T.DateType()
SNAPSHOT_FIELDS = [
    ("period_web", _S), ("share_url", _S), ("aweme_id", _S), ("job_date", _D),
    ("period", _S), ("region", _S), ("first_seen_date", _D),
    ("create_time", T.TimestampNTZType()), ("rescrape_3d", T.ByteType()),
    ("rescrape_7d", T.ByteType()), ("createTime_web", _S), ("desc", _S),
    ("is_ads", T.BooleanType()), ("video_cover", _S), ("video_originCover", _S),
    ("author_id", _S), ("author_verified", _S), ("author_uniqueId", _S),
    ("author_nickname", _S), ("author_followerCount", _S), ("author_followingCount", _S),
    ("author_heart", _S), ("author_heartCount", _S), ("author_videoCount", _S),
    ("author_diggCount", _S), ("author_friendCount", _S), ("music_id", _S),
    ("music_title", _S), ("music_playUrl", _S), ("music_authorName", _S),
    ("stats_diggCount", _S), ("stats_shareCount", _S), ("stats_commentCount", _S),
    ("stats_playCount", _S), ("stats_collectCount", _S), ("stats_repostCount", _S),
]
SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SNAPSHOT_FIELDS])
SNAPSHOT_COLUMNS = [n for n, _ in SNAPSHOT_FIELDS]

# Snapshot columns copied from the post object: output name -> JSON path
# relative to the object.  is_ads is handled apart because it must be a JSON
# boolean.
PAYLOAD_FIELDS = [
    ("createTime_web", "$.createTime"), ("desc", "$.desc"),
    ("video_cover", "$.video.cover"), ("video_originCover", "$.video.originCover"),
    ("author_id", "$.author.id"), ("author_verified", "$.author.verified"),
    ("author_uniqueId", "$.author.uniqueId"), ("author_nickname", "$.author.nickname"),
    ("author_followerCount", "$.authorStatsV2.followerCount"),
    ("author_followingCount", "$.authorStatsV2.followingCount"),
    ("author_heart", "$.authorStatsV2.heart"), ("author_heartCount", "$.authorStatsV2.heartCount"),
    ("author_videoCount", "$.authorStatsV2.videoCount"),
    ("author_diggCount", "$.authorStatsV2.diggCount"),
    ("author_friendCount", "$.authorStatsV2.friendCount"),
    ("music_id", "$.music.id"), ("music_title", "$.music.title"),
    ("music_playUrl", "$.music.playUrl"), ("music_authorName", "$.music.authorName"),
    ("stats_diggCount", "$.statsV2.diggCount"), ("stats_shareCount", "$.statsV2.shareCount"),
    ("stats_commentCount", "$.statsV2.commentCount"), ("stats_playCount", "$.statsV2.playCount"),
    ("stats_collectCount", "$.statsV2.collectCount"), ("stats_repostCount", "$.statsV2.repostCount"),
]

# Sub-objects of the post object that must be objects when present.
ITEM_SUB_OBJECTS = ("video", "author", "authorStatsV2", "music", "statsV2")

# The 26 columns filled from the payload (createTime_web to stats_repostCount).
PAYLOAD_COLUMNS = SNAPSHOT_COLUMNS[10:]
