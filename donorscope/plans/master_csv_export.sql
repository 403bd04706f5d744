SELECT * FROM rfm_master
