SELECT * FROM ${bronze_customer} WHERE ('0x' || md5('25:' || c_customer_sk)[:8])::BIGINT < 0.03 * 4294967296
