-- One JSON-RPC payload per batch of blocks that lack a time.
SELECT batch_no, numbers[1] AS first_block, numbers[-1] AS last_block,
    len(numbers)::INTEGER AS blocks,
    to_json([
        json_object(
            'jsonrpc', '2.0', 'id', number, 'method', 'eth_getBlockByNumber',
            'params', json_array(printf('0x%x', number), false)
        ) FOR number IN numbers
    ])::VARCHAR AS payload
FROM {{block_batches}}
