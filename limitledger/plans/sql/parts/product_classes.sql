-- Class of every listed product code.
SELECT unnest(['1000','1100','1200','1300','1400','1500','1600','1700','3000','3500','4000','4200','4600','4700','4800',
               '6000','6100','6200','6300','6400','6500','6600','6700','6800','6900','7000','7100','7200','7300','7400','7500']) AS code,
       'revolving' AS class
UNION ALL
SELECT unnest(['2000','2100','2200','2300','2400','2500','2600','2700','3100','3600','5000','5100','5200',
               '8000','8100','8200','8300','8400','8500','8600','8700','8800','8900','9000','9100','9200','9300','9400','9500','9700']),
       'non_revolving'
