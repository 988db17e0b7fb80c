"""Names of the change-record wire format: system columns and protocols."""

from __future__ import annotations

# System columns of a change row.
ID = "ums_id_"
TS = "ums_ts_"
OP = "ums_op_"
UID = "ums_uid_"
ACTIVE = "ums_active_"
SYSTEM_COLUMNS = (TS, ID, OP)

# Operation codes: insert, update, delete, before-image of an update.
INSERT, UPDATE, DELETE, BEFORE = "i", "u", "d", "b"

# Protocol types carried in message keys and envelope bodies.
INITIAL = "data_initial_data"
INCREMENT = "data_increment_data"
BATCH = "data_batch_data"
HEARTBEAT = "data_increment_heartbeat"
INCREMENT_END = "data_increment_termination"
BATCH_END = "data_batch_termination"
DATA_PROTOCOLS = (INITIAL, INCREMENT, BATCH)
CONTROL_PROTOCOLS = (HEARTBEAT, INCREMENT_END, BATCH_END)

# Record position columns of a raw message; equal positions are copies.
POSITION = ("msg_topic", "msg_partition", "msg_offset")
MESSAGE_COLUMNS = ("msg_topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "msg_ts")
MESSAGE_SCHEMA = (
    "msg_topic string, msg_partition int, msg_offset bigint, "
    "msg_key string, msg_value string, msg_ts timestamp"
)
