-- uses: band_hits
SELECT
    series_id, step,
    max(if(side = 0, worth, 0)) AS peak,
    max(if(side = 1 AND worth = 11, worth, 0)) AS sw_before_11,
    max(if(side = 1 AND worth = 10, worth, 0)) AS sw_before_10,
    max(if(side = 1 AND worth = 9, worth, 0)) AS sw_before_9,
    max(if(side = 1 AND worth = 8, worth, 0)) AS sw_before_8,
    max(if(side = 1 AND worth = 7, worth, 0)) AS sw_before_7,
    max(if(side = 1 AND worth = 6, worth, 0)) AS sw_before_6,
    max(if(side = 1 AND worth = 5, worth, 0)) AS sw_before_5,
    max(if(side = 1 AND worth = 4, worth, 0)) AS sw_before_4,
    max(if(side = 1 AND worth = 3, worth, 0)) AS sw_before_3,
    max(if(side = 1 AND worth = 2, worth, 0)) AS sw_before_2,
    max(if(side = 1 AND worth = 1, worth, 0)) AS sw_before_1,
    max(if(side = -1 AND worth = 11, worth, 0)) AS sw_after_11,
    max(if(side = -1 AND worth = 10, worth, 0)) AS sw_after_10,
    max(if(side = -1 AND worth = 9, worth, 0)) AS sw_after_9,
    max(if(side = -1 AND worth = 8, worth, 0)) AS sw_after_8,
    max(if(side = -1 AND worth = 7, worth, 0)) AS sw_after_7,
    max(if(side = -1 AND worth = 6, worth, 0)) AS sw_after_6,
    max(if(side = -1 AND worth = 5, worth, 0)) AS sw_after_5,
    max(if(side = -1 AND worth = 4, worth, 0)) AS sw_after_4,
    max(if(side = -1 AND worth = 3, worth, 0)) AS sw_after_3,
    max(if(side = -1 AND worth = 2, worth, 0)) AS sw_after_2,
    max(if(side = -1 AND worth = 1, worth, 0)) AS sw_after_1,
    sum(worth)::INT AS target_sw
FROM band_hits
GROUP BY series_id, step
