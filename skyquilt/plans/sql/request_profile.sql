-- uses: request_shares
SELECT * FROM request_shares
