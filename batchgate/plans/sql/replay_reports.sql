-- uses: _published
SELECT batch_id, topic, partition_id, log_offset, created_at, parsed, payload_batch_id, check_count,
    spc_result, ncn_result, cpv_result, mes_result, event
FROM published
