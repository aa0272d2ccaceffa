SELECT * FROM area_risk
