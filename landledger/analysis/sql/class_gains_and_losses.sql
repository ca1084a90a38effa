-- uses: class_accounts
SELECT geocode, period, class_name, kept_ha::DOUBLE AS kept_ha, gained_ha::DOUBLE AS gained_ha,
       lost_ha::DOUBLE AS lost_ha, net_ha::DOUBLE AS net_ha
FROM class_accounts
