WITH features AS (
    SELECT if(isnan(Age), NULL, Age) AS Age, if(isnan(Fare), NULL, Fare) AS Fare, Parch, Pclass, SibSp, Survived
    FROM passenger_list
),
medians AS (SELECT list_sort(list(COLUMNS(*)))[count(COLUMNS(*)) // 2 + 1] FROM features)
SELECT
    coalesce(Age, (SELECT m.Age FROM medians m)) AS Age,
    coalesce(Fare, (SELECT m.Fare FROM medians m)) AS Fare,
    coalesce(Parch, (SELECT m.Parch FROM medians m)) AS Parch,
    coalesce(Pclass, (SELECT m.Pclass FROM medians m)) AS Pclass,
    coalesce(SibSp, (SELECT m.SibSp FROM medians m)) AS SibSp,
    coalesce(Survived, (SELECT m.Survived FROM medians m)) AS Survived
FROM features
