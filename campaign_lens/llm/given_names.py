"""Given names by script, gender and region.

Each line holds names of one script, gender and region.  Left out are names that are months, places or
common words far more often than persons (May, April, Will, Georgia, Paris).
"""

GIVEN_NAMES = (
    "James Robert William Michael David Richard Thomas Wolfgang Klaus Jürgen Pierre Jacques François Carlos José Miguel",
    "Elizabeth Patricia Jennifer Barbara Susan Margaret Ursula Sabine Monika Sophie Camille Amélie Carmen Lucía Pilar Isabel",
    "Иван Дмитрий Сергей Алексей Николай Михаил",
    "Ольга Наталья Светлана Татьяна Екатерина Анна",
    # English, men
    "John Joseph Charles Christopher Daniel Matthew Anthony Mark Donald Steven Stephen Paul Andrew Joshua Kenneth Kevin Brian "
    "George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Larry Justin Scott Brandon Benjamin "
    "Samuel Gregory Alexander Frank Patrick Raymond Jack Dennis Jerry Tyler Aaron Adam Nathan Henry Douglas Zachary Peter "
    "Kyle Noah Ethan Jeremy Walter Christian Keith Roger Terry Austin Sean Gerald Carl Harold Dylan Arthur Lawrence Jesse "
    "Bryan Billy Bruce Gabriel Joe Logan Alan Albert Willie Elijah Randy Wayne Vincent Mason Roy Ralph Bobby Russell Bradley "
    "Philip Phillip Eugene Howard Fred Frederick Ernest Martin Craig Stanley Shawn Travis Leonard Earl Jimmy Francis Todd "
    "Dale Allen Rodney Norman Marvin Glenn Jeff Chad Melvin Alfred Kyle Edwin Herbert Clarence Calvin Clifford Leroy Theodore "
    "Oscar Jay Jim Tom Mike Bill Bob Ben Dan Dave Steve Greg Matt Tim Tony Sam Nick Alex Chris Ken Ron Don Ray Ted Ed Andy "
    "Liam Oliver Lucas Owen Caleb Isaac Luke Connor Evan Gavin Ian Colin Neil Nigel Graham Stuart Simon Trevor Derek Barry "
    "Geoffrey Malcolm Duncan Angus Callum Hamish Rory Declan Brendan Aidan Harry Oscar Archie Alfie Freddie Toby Felix Hugh "
    "Hugo Jude Miles Max Julian Adrian Damian Dominic Spencer Warren Wesley Clyde Floyd Leon Lloyd Lewis Louis Maurice Milton "
    "Nathaniel Perry Reginald Rex Roland Rupert Sebastian Sidney Silas Tobias Victor Vernon Wallace Winston Zane Cody Cameron",
    # English, women
    "Mary Linda Jessica Sarah Karen Lisa Nancy Betty Sandra Ashley Emily Kimberly Donna Michelle Carol Amanda Melissa Deborah "
    "Stephanie Dorothy Rebecca Sharon Laura Cynthia Amy Kathleen Angela Shirley Brenda Emma Anna Pamela Nicole Samantha "
    "Katherine Catherine Christine Debra Rachel Carolyn Janet Maria Olivia Heather Helen Diane Julie Joyce Victoria Ruth "
    "Lauren Kelly Christina Joan Evelyn Judith Andrea Hannah Megan Cheryl Jacqueline Martha Madison Teresa Gloria Sara Janice "
    "Ann Anne Kathryn Abigail Jean Frances Alice Judy Julia Grace Denise Amber Doris Marilyn Danielle Beverly Theresa Diana "
    "Brittany Natalie Rose Isabella Alexis Kayla Lori Tiffany Tammy Jane Ava Mia Charlotte Amelia Harper Ella Chloe Zoe Lily "
    "Lucy Ellie Molly Daisy Phoebe Freya Imogen Poppy Florence Harriet Eleanor Beatrice Edith Agnes Ethel Mildred Irene Louise "
    "Josephine Rosemary Sylvia Vivian Yvonne Wendy Tracy Tina Sally Robin Rita Regina Peggy Paula Norma Nina Naomi Monica "
    "Miranda Meredith Maureen Marjorie Marion Lynn Lorraine Leslie Kate Katie Kathy Karla Joanne Joanna Jill Jenny Jenna "
    "Jeanne Gwendolyn Gail Fiona Erin Erica Emmeline Ellen Elaine Eileen Claire Clara Cindy Cecilia Carrie Bridget Bonnie "
    "Bethany Becky Audrey Annie Annette Anita Allison Alison Alicia Siobhan Niamh Aoife Moira Sheila Shannon Stella Susanna "
    "Suzanne Tara Vanessa Vera Veronica Winifred Sue Liz Beth Pam Deb Patty Penny Penelope Hazel Ivy Nora Violet Scarlett",
    # German, Dutch and Nordic, men
    "Hans Heinrich Karl Kurt Ludwig Günther Günter Helmut Horst Dieter Manfred Gerhard Rolf Uwe Bernd Jörg Ralf Frank Stefan "
    "Andreas Matthias Markus Florian Lukas Jonas Maximilian Moritz Johannes Friedrich Wilhelm Otto Ernst Fritz Franz Josef "
    "Georg Heinz Herbert Hermann Joachim Jochen Konrad Lothar Norbert Rainer Reinhard Rüdiger Siegfried Sven Torsten Thorsten "
    "Ulrich Volker Werner Winfried Holger Henning Hendrik Jan Jens Kai Lars Niklas Nils Olaf Ole Björn Erik Gustav Henrik "
    "Anders Magnus Mikael Håkan Søren Rasmus Mads Pieter Willem Cornelis Joost Maarten Sander Bram Daan Tobias Timo Tim Finn "
    "Leon Paul Elias Emil Anton Philipp Christoph Karl-Heinz Hans-Peter Klaus-Peter Hans-Jürgen",
    # German, Dutch and Nordic, women
    "Angela Petra Claudia Susanne Birgit Heike Martina Andrea Gabriele Renate Helga Ingrid Gisela Christa Brigitte Karin "
    "Hannelore Erika Elke Ute Silke Anke Antje Bettina Britta Christiane Cornelia Dagmar Doris Elfriede Elisabeth Eva Franziska "
    "Frauke Gerda Gertrud Greta Gudrun Hanna Hannah Heidi Hildegard Ilse Inge Irmgard Jana Johanna Jutta Katharina Katja Katrin "
    "Kerstin Kirsten Lena Leonie Lieselotte Lina Luisa Magdalena Margarete Marlene Marie Mareike Melanie Nadine Nicole Regina "
    "Rosemarie Ruth Sandra Sigrid Silvia Simone Sonja Stefanie Steffi Svenja Tanja Ulrike Ulla Ursel Vera Waltraud Astrid "
    "Annika Freja Frida Ingeborg Karen Kristina Linnea Maja Sanne Saskia Femke Anneke Anna-Lena Anne-Marie Eva-Maria",
    # French, men
    "Jean Michel Philippe Alain Bernard Christophe Nicolas Laurent Stéphane Frédéric Olivier Éric Pascal Sébastien Thierry "
    "Julien Christian Daniel Gérard Guillaume Antoine Mathieu Alexandre Vincent Didier Jérôme Marcel Henri André René Roger "
    "Louis Georges Maurice Robert Lucien Raymond Yves Xavier Étienne Émile Édouard Benoît Bruno Cédric Claude Damien Fabien "
    "Fabrice Gilles Grégory Guy Hervé Hugues Jean-Pierre Jean-Paul Jean-Claude Jean-Luc Jean-Marc Jean-Michel Jean-François "
    "Jean-Jacques Jean-Louis Joël Loïc Ludovic Luc Marc Maxime Noël Patrice Quentin Raphaël Régis Rémi Romain Serge Théo "
    "Thibault Tristan Valentin Baptiste Clément Corentin Gaston Gustave Léon Léo Mathis Enzo",
    # French, women
    "Marie Nathalie Isabelle Sylvie Catherine Martine Christine Françoise Valérie Sandrine Véronique Nicole Stéphanie Céline "
    "Chantal Patricia Anne Brigitte Julie Monique Aurélie Laurence Annie Élodie Dominique Hélène Jeanne Jacqueline Mireille "
    "Colette Danielle Denise Édith Éliane Élise Émilie Estelle Évelyne Florence Geneviève Ginette Josiane Juliette Laure Léa "
    "Louise Lucie Madeleine Manon Margaux Marguerite Marine Marion Mathilde Mélanie Michèle Noémie Odette Océane Pauline Renée "
    "Simone Solange Suzanne Thérèse Virginie Yvette Zoé Chloé Clémence Clotilde Agnès Adèle Anaïs Audrey Bérénice Delphine",
    # Spanish, Portuguese and Italian, men
    "Juan Antonio Francisco Manuel Jesús Javier Rafael Pedro Ángel Alejandro Fernando Luis Sergio Jorge Alberto Álvaro Diego "
    "Adrián Raúl Enrique Ramón Vicente Iván Rubén Óscar Andrés Joaquín Santiago Eduardo Víctor Roberto Jaime Ignacio Alfonso "
    "Salvador Ricardo Mario Emilio Julio Guillermo Gabriel Gonzalo Hugo Martín Mateo Nicolás Pablo Tomás Esteban Felipe Gustavo "
    "Héctor Hernán Lorenzo Marcos Mauricio Rodrigo Jose Jesus Ramiro Arturo César Cristóbal Domingo Ernesto Federico Agustín "
    "João Joaquim Paulo Tiago Thiago Nuno Rui Luiz Marcelo Caio Vinícius Giuseppe Giovanni Marco Luca Matteo Andrea Alessandro "
    "Francesco Stefano Paolo Pietro Luigi Angelo Vincenzo Salvatore Carlo Franco Bruno Massimo Fabio Davide Simone Riccardo "
    "Giorgio Gianluca Gianni Enrico Claudio Leonardo Michele Nicola Raffaele Roberto Silvio Umberto Valerio",
    # Spanish, Portuguese and Italian, women
    "María Josefa Dolores Francisca Antonia Ana Cristina Marta Mercedes Rosario Teresa Juana Raquel Rocío Silvia Inés Lucia "
    "Concepción Montserrat Beatriz Rosa Encarnación Manuela Elena Sofía Sofia Valentina Camila Daniela Gabriela Mariana Alejandra "
    "Fernanda Guadalupe Verónica Leticia Lorena Natalia Nuria Noelia Olga Paloma Patrícia Paz Ximena Yolanda Esperanza Estela "
    "Eugenia Graciela Irene Jimena Julieta Luisa Marisol Maribel Margarita Mónica Rebeca Soledad Susana Adriana Alba Amparo "
    "Ángela Aurora Blanca Catalina Consuelo Constanza Elvira Esther Juliana Luciana Larissa Giulia Chiara Francesca Federica "
    "Alessia Martina Giovanna Paola Roberta Simona Stefania Elisa Ilaria Lucrezia Bianca Caterina Antonella Donatella Rosanna",
    # Polish, Czech, Hungarian, Balkan, Greek and Slavic names in Latin script, men
    "Piotr Krzysztof Andrzej Tomasz Paweł Michał Marcin Jakub Łukasz Mateusz Grzegorz Stanisław Wojciech Zbigniew Jerzy Kazimierz "
    "Jiří Petr Pavel Tomáš Jaroslav Zdeněk Miroslav Václav Vladimír László István József Gábor Zoltán Ferenc Péter Attila Balázs "
    "Dragan Goran Zoran Nikola Marko Luka Milan Bojan Ivan Dimitri Dmitri Dmitry Sergei Sergey Alexei Nikolai Mikhail Vladimir "
    "Boris Igor Oleg Yuri Viktor Andrei Anatoly Konstantin Maxim Pyotr Ivo Ion Mihai Radu Georgios Dimitrios Konstantinos Ioannis "
    "Nikos Yannis Kostas Panagiotis Volodymyr Oleksandr Andriy Taras Bohdan",
    # Polish, Czech, Hungarian, Balkan, Greek and Slavic names in Latin script, women
    "Agnieszka Katarzyna Małgorzata Ewa Krystyna Joanna Zofia Jadwiga Danuta Halina Barbora Jiřina Kateřina Lenka Zuzana Tereza "
    "Erzsébet Katalin Ilona Zsuzsanna Ágnes Judit Dragana Jelena Milica Ivana Snežana Svetlana Tatiana Natalia Natasha Olga Irina "
    "Ekaterina Yekaterina Ludmila Lyudmila Galina Nadezhda Oksana Ksenia Anastasia Daria Polina Yulia Elena Ioana Mihaela Eleni "
    "Vasiliki Aikaterini Oleksandra Halyna",
    # Arabic, Persian, Turkish and Hebrew, men
    "Mohammed Muhammad Mohamed Mohammad Ahmed Ahmad Ali Omar Hassan Hussein Hussain Ibrahim Khalid Khaled Youssef Yusuf Mustafa "
    "Mahmoud Abdullah Abdul Abdulrahman Karim Tariq Tarek Samir Rashid Faisal Bilal Hamza Jamal Nasser Said Saeed Salim Walid "
    "Ziad Amir Reza Hossein Mehdi Mehmet Murat Emre Osman Kemal Burak Hakan Serkan Avi Moshe Yosef Yitzhak Shlomo Eitan",
    # Arabic, Persian, Turkish and Hebrew, women
    "Fatima Aisha Khadija Maryam Mariam Zainab Layla Leila Amina Nour Noor Yasmin Yasmine Salma Samira Nadia Rania Huda Hala "
    "Farida Jamila Karima Latifa Malika Naima Rashida Safiya Soraya Zahra Shirin Parisa Ayşe Fatma Emine Hatice Zeynep Elif Merve "
    "Miriam Rivka Shira Tamar Yael Noa",
    # South Asian, men
    "Rajesh Suresh Ramesh Mahesh Amit Anil Sunil Sanjay Vijay Ajay Rahul Rohit Rohan Arjun Vikram Vivek Ravi Raj Rakesh Manoj "
    "Mukesh Dinesh Ganesh Deepak Ashok Arun Anand Aditya Arvind Gaurav Harish Karthik Krishna Kumar Mohan Nikhil Nitin Pradeep "
    "Prakash Pranav Sandeep Satish Shankar Siddharth Srinivas Varun Venkatesh Imran Asif Farhan",
    # South Asian, women
    "Priya Pooja Neha Anjali Sunita Anita Kavita Deepa Deepika Divya Lakshmi Meena Meera Nisha Padma Radha Rani Rekha Ritu Sapna "
    "Seema Shanti Shreya Sita Sneha Swati Usha Vidya Aishwarya Ananya Asha Geeta Indira Jyoti Kamala Lata Madhuri Nandini",
    # East and Southeast Asian and African names in Latin script, men
    "Hiroshi Takashi Kenji Satoshi Kazuo Haruto Yuto Daiki Takeshi Makoto Akira Ichiro Kenta Ryota Wei Jun Ming Jian Hao Qiang "
    "Minjun Jihoon Sungmin Nguyen Minh Tuan Budi Agus Kwame Kofi Chidi Emeka Oluwaseun Tunde Sipho Thabo Juma Kamau Mamadou Ousmane",
    # East and Southeast Asian and African names in Latin script, women
    "Yuki Yoko Keiko Naoko Sakura Haruka Akiko Michiko Tomoko Emiko Kumiko Mei Xiaoyan Jing Ling Fang Jiyoung Minji Soojin Eunji "
    "Linh Thuy Siti Dewi Ama Akosua Abena Ngozi Chioma Adaeze Folake Nomvula Thandiwe Wanjiru Aminata Fatou",
    # Russian, Ukrainian and Bulgarian, men
    "Александр Андрей Владимир Виктор Василий Юрий Игорь Олег Павел Пётр Петр Роман Максим Евгений Константин Денис Антон Артём "
    "Артем Никита Илья Кирилл Егор Борис Валерий Виталий Геннадий Георгий Григорий Анатолий Вячеслав Станислав Степан Фёдор Федор "
    "Лев Леонид Даниил Тимофей Матвей Руслан Тимур Ярослав Семён Захар Аркадий Богдан Тарас Володимир Олександр Георги Димитър",
    # Russian, Ukrainian and Bulgarian, women
    "Мария Елена Ирина Людмила Галина Юлия Анастасия Валентина Нина Марина Надежда Любовь Вера Лариса Тамара Оксана Дарья Ксения "
    "Александра Алина Виктория Полина Елизавета София Софья Маргарита Евгения Кристина Лидия Зинаида Раиса Антонина Яна Диана "
    "Вероника Варвара Алла Инна Жанна Зоя Клавдия Олена Наталія Оксана Марія",
)
