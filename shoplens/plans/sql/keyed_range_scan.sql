SELECT row_key, cells FROM visit_history WHERE row_key >= '10000050' AND row_key < '10000051'
