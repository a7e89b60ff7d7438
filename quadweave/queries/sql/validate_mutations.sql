-- with: judged_calls
SELECT seq, tx_id, op, reason FROM judged_calls WHERE reason IS NOT NULL
